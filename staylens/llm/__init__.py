"""Operations on text corpora: deduplication, tokenizing, scoring, sharding and packing.

Every operator takes a DataFrame with at least ``doc_id`` (unique integer)
and ``text`` and returns a DataFrame. Nulls count as empty texts, texts are
always read whole, extra columns are ignored unless an operator says that
it keeps them, and an empty table gives an empty result.
"""
