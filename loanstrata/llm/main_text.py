"""Extract the main text of web pages based on line-level text density.

Once markup is stripped, an article is a dense run of long lines, while the rest of the page is sparse. A rolling sum
of line lengths therefore rises sharply where the article begins and drops where it ends (Chen,
"General Web Page Text Extraction Based on the Line Block Distribution Function", 2010).
"""

from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_remove,
    arrays_overlap,
    arrow_udf,
    coalesce,
    col,
    flatten,
    get,
    length,
    lit,
    sequence,
    size,
    struct,
    transform,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_type

from loanstrata.llm.markup import parse_page_layout
from loanstrata.llm.rows import (
    evaluate_once,
    pack_columns,
    unpack_columns,
    sanitize_text,
)

_LINES_TYPE = pa.struct(
    {
        "texts": pa.list_(pa.string()),
        "lengths": pa.list_(pa.int64()),
        "stories": pa.list_(pa.int32()),
    }
)


@dataclass(frozen=True)
class LineBlocks:
    """Rules for segmenting a page's lines into blocks and selecting those that form the main text.

    A block starts where the rolling sum over the last ``window`` lines becomes positive and ends where it returns
    to 0. The block with the most text is always kept. Any other block is kept if its rolling sum reaches ``min_peak``
    and it either has at least ``min_share`` of the largest block's text or shares a story id (see
    :func:`parse_page_layout`) with a block that does. This keeps all dense blocks of an article, however small.
    """

    window: int = 3
    min_peak: int = 80
    min_share: float = 0.5

    def find(self, lengths: Column, story_ids: Column | None = None) -> Column:
        """Return the blocks to keep, each with its 1-based ``first`` line and its number of ``lines``.

        ``story_ids`` holds each line's story id, in ascending order. If omitted, blocks are not grouped by story.
        """

        def window_sum(end: Column) -> Column:
            return sum(
                coalesce(get(lengths, end - offset), lit(0))
                for offset in range(self.window)
            )

        distribution = transform(
            sequence(lit(0), size(lengths) + self.window), window_sum
        )
        return evaluate_once(
            evaluate_once(distribution, partial(self._blocks, lengths)),
            partial(self._main_blocks, story_ids),
        )

    def _blocks(self, lengths: Column, distribution: Column) -> Column:
        def is_positive(index: Column) -> Column:
            return coalesce(get(distribution, index) > 0, lit(False))

        def build_block(start: Column, end: Column) -> Column:
            first_line = start + 1
            num_lines = end - start - self.window + 1
            return struct(
                first_line.alias("first"),
                num_lines.alias("lines"),
                array_max(F.slice(distribution, first_line, num_lines)).alias("peak"),
                aggregate(
                    F.slice(lengths, first_line, num_lines),
                    lit(0).cast("bigint"),
                    lambda acc, x: acc + x,
                ).alias("mass"),
            )

        positions = sequence(lit(0), size(distribution) - 1)
        starts = F.filter(
            positions, lambda index: is_positive(index) & ~is_positive(index - 1)
        )
        ends = F.filter(
            positions, lambda index: ~is_positive(index) & is_positive(index - 1)
        )
        return zip_with(starts, ends, build_block)

    def _main_blocks(self, story_ids: Column | None, blocks: Column) -> Column:
        def is_main(block: Column, max_length: Column) -> Column:
            return (block.mass == max_length) | (
                (block.peak >= self.min_peak)
                & (block.mass >= self.min_share * max_length)
            )

        def get_story_ids(block: Column) -> Column:
            return array_distinct(F.slice(story_ids, block.first, block.lines))

        def select_blocks(max_length: Column) -> Column:
            def include_story_blocks(main_story_ids: Column) -> Column:
                def is_continuation(block: Column) -> Column:
                    return (block.peak >= self.min_peak) & arrays_overlap(
                        get_story_ids(block), main_story_ids
                    )

                return F.filter(
                    blocks,
                    lambda block: is_main(block, max_length) | is_continuation(block),
                )

            main_blocks = F.filter(blocks, lambda block: is_main(block, max_length))
            if story_ids is None:
                return main_blocks
            return evaluate_once(
                array_distinct(flatten(transform(main_blocks, get_story_ids))),
                include_story_blocks,
            )

        return evaluate_once(array_max(blocks.mass), select_blocks)


def extract_main_text(
    pages: DataFrame, blocks: LineBlocks = LineBlocks(), html_column: str = "html"
) -> DataFrame:
    """Add each page's main ``text``, one line per paragraph, and its length in code points, ``n_chars``.

    Pages are processed independently, with no shuffle, so duplicate rows and null ids get no special handling. Null,
    empty and navigation-only pages produce an empty string. Pages are never truncated, malformed or incomplete markup
    is parsed on a best-effort basis, and all blocks that tie for the most text are kept.
    """

    @arrow_udf(from_arrow_type(_LINES_TYPE))
    def strip_markup(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [parse_page_layout(html.as_py()) for html in html_batch], _LINES_TYPE
        )

    def build_main_text(lines: Column) -> Column:
        main_blocks = blocks.find(lines.lengths, lines.stories)
        block_lines = transform(
            main_blocks, lambda block: F.slice(lines.texts, block.first, block.lines)
        )
        return array_join(array_remove(flatten(block_lines), ""), "\n")

    stripped = pack_columns(pages, lines=strip_markup(sanitize_text(html_column)))
    extracted = stripped.select(
        "row", evaluate_once(col("lines"), build_main_text).alias("text")
    )
    return unpack_columns(
        extracted, text=col("text"), n_chars=length("text").cast("bigint")
    )
