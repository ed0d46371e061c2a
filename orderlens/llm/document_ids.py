"""Ids for rows that have none."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def document_id(docs: DataFrame) -> Column:
    """``doc_id`` as a long; a row without one is known by a hash of its text, from 2^62 upwards.

    So it sorts after the usual ids and stands for a group only if no row with such an id does.
    """
    own = F.xxhash64(F.lit("text"), docs["text"]).bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
    return F.coalesce(docs["doc_id"].cast("long"), own)
