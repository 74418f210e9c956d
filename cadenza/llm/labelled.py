"""Labelled texts to learn from, and the fold of rows that no model may learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str | Column, folds: int) -> Column:
    """A row's fold, 0 to `folds` - 1, from the CRC-32 of its id as text."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds))


def examples(docs: DataFrame, labels: DataFrame, label: str, max_examples: int) -> DataFrame:
    """`doc_id`, `text` and `label` (0 or 1) of up to about `max_examples` labelled rows.

    With more labelled rows than that, each stays by a hash of its id, with equal chance. The
    chosen labels are few whatever the size of the corpus, so they go to the texts and not the
    texts to them. Rows without an id or a label are no examples; a repeated id gives one.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).dropna()
    known = known.groupBy("doc_id").agg(F.max("label").alias("label"))
    share = max_examples / max(known.count(), 1)
    if share < 1:
        slots = 1 << 30
        known = known.where(F.pmod(F.xxhash64("doc_id", F.lit(label)), F.lit(slots)) < int(share * slots))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(known), "doc_id")
