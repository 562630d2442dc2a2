-- The rows of `cells`, with their text `value` read in every way that Silver may read it.
SELECT *,
       regexp_replace(value, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS stripped,
       regexp_replace(replace(value, ',', ''), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS digits,
       coalesce(stripped, '') IN ('', 'nan', 'None') AS is_blank,
       nullif(stripped, 'nan') AS as_text,
       CASE WHEN regexp_full_match(digits, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                 AND isfinite(try_cast(digits AS DOUBLE))
            THEN try_cast(digits AS DOUBLE) END AS as_number,
       CASE WHEN regexp_full_match(digits, '[+-]?\d+') THEN try_cast(digits AS BIGINT) END AS as_integer,
       CASE lower(stripped) WHEN 'true' THEN true WHEN 'false' THEN false END AS as_boolean,
       regexp_extract(
           stripped,
           '^(\d{4}-\d\d?-\d\d?)(?:[ T](\d\d?:\d\d(?::\d\d(?:\.\d+)?)?)(?:Z|([+-])(\d\d):(\d\d))?)?$',
           ['day', 'clock', 'sign', 'hours', 'minutes']) AS iso,
       CASE WHEN iso['day'] <> ''
            THEN try_cast(iso['day'] AS DATE) + try_cast(coalesce(nullif(iso['clock'], ''), '0:00') AS TIME)
                 - to_hours(coalesce(try_cast(iso['sign'] || iso['hours'] AS INTEGER), 0))
                 - to_minutes(coalesce(try_cast(iso['sign'] || iso['minutes'] AS INTEGER), 0))
            WHEN regexp_full_match(stripped, '(\d{4}/\d\d?/\d\d?|\d\d?/\d\d?/\d{4})( \d\d?:\d\d(:\d\d)?)?')
            THEN try_strptime(regexp_replace(stripped, '^(\d\d?/\d\d?)/(\d{4})', '\2/\1'),
                              ['%Y/%m/%d', '%Y/%m/%d %H:%M', '%Y/%m/%d %H:%M:%S'])
       END AS as_time
FROM cells
