"""Raw id normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ARTICLE_ID_WIDTH = 10


def pad_article_id(raw: Column, width: int = ARTICLE_ID_WIDTH) -> Column:
    """Trim and left-pad with zeros to ``width``; longer ids are kept whole, never cut."""
    t = F.trim(raw)
    return F.when(F.length(t) < width, F.lpad(t, width, "0")).otherwise(t)


def short_key(ids: Column | str) -> Column:
    """An id as bytes; pairs of lower-case hex digits, which shuffles hardly compress, take one byte each."""
    text = F.col(ids) if isinstance(ids, str) else ids
    digits = F.unhex(text)
    # The first byte tells both forms apart.
    return F.when(F.lower(F.hex(digits)) == text, F.concat(F.unhex(F.lit("01")), digits)).otherwise(F.concat(F.unhex(F.lit("00")), text.cast("binary")))


def id_of_key(keys: Column | str) -> Column:
    """The id that ``short_key`` made the bytes of."""
    key = F.col(keys) if isinstance(keys, str) else keys
    rest = F.substring(key, 2, 2**31 - 1)
    return F.when(F.substring(key, 1, 1) == F.unhex(F.lit("01")), F.lower(F.hex(rest))).otherwise(rest.cast("string"))
