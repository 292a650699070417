"""Column expressions that extract the curriculum block from a task title."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from peerlake.schema import BLOCKS

_BLOCK_PREFIX_PATTERN = rf"(?s)^({'|'.join(BLOCKS)})._"


def extract_block(title: Column | str) -> Column:
    """Return the title's block prefix if followed by any one character and "_", otherwise null."""
    return F.nullif(F.regexp_extract(title, _BLOCK_PREFIX_PATTERN, 1), F.lit(""))


def extract_block_or_other(title: Column | str) -> Column:
    """Like `extract_block`, but return "other" for titles that match no block."""
    return F.coalesce(extract_block(title), F.lit("other"))
