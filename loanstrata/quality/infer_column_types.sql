WITH parsed AS {{ bronze_cells }}
SELECT * FROM {{ inferred_types }}
