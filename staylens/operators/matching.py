"""Accounts behind loyalty sign-ups that were typed by hand.

Two texts are as alike as the share of three-character pieces that they have in
common. Texts that are alike enough share several of their rarest pieces, so
only texts that share two of those are looked up: common pieces, such as those
of a mail provider's name or a frequent syllable, bring nobody together. What
is found is then compared in full, and no pair that is alike enough is missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.operators.common import one_row

MIN_LIKENESS = 0.6

# Alike texts share at least so many pieces among their rarest. Pieces are dealt
# into one group less, so that two of the shared ones always fall into one group.
_SHARED = 5
# Pieces that fewer than one in so many texts have count as equally rare.
_RARE = 10_000


def _texts(people: DataFrame, key: str) -> DataFrame:
    """``key`` and the ``text`` to compare, name and email, for those with an email."""
    text = F.trim(F.regexp_replace(F.lower(F.concat_ws(" ", "full_name", "email")), r"(?U)\s+", " "))
    return people.where(F.regexp_like("email", F.lit(r"(?U)\S"))).select(key, text.alias("text")).where(F.length("text") >= 3)


def _pieces(text: str) -> Column:
    """The different three-character pieces of a text."""
    return F.expr(f"array_distinct(transform(sequence(1, length({text}) - 2), i -> substr({text}, i, 3)))")


def _common_pieces(texts: DataFrame) -> DataFrame:
    """Each ``piece`` that is not rare and the number ``n`` of texts with it.

    A text has few pieces, so few pieces can be in many texts: the result stays
    small for any number of texts.
    """
    counts = texts.select(F.explode(_pieces("text")).alias("piece")).groupBy("piece").agg(F.count(F.lit(1)).alias("n"))
    total = texts.agg(F.count(F.lit(1)).alias("total"))
    return counts.crossJoin(one_row(total)).where(F.col("n") * _RARE >= F.col("total")).select("piece", "n")


def _rare_pairs(texts: DataFrame, common: DataFrame, min_likeness: float) -> DataFrame:
    """A row per text and ``pair`` of its rarest pieces that are in one group.

    ``last`` is the place of the pair's more common piece, counted from the
    rarest. ``size`` is the text's number of pieces. ``low`` and ``high`` are 128
    bits, each set if an odd number of pieces falls on it: two texts differ in at
    least as many pieces as bits.
    """
    spot = F.xxhash64("piece")
    bit = F.expr("shiftleft(1L, cast(xxhash64(piece) & 63 as int))")
    in_low = spot.bitwiseAND(F.lit(64)) == 0
    ranked = (
        texts.select("id", "text", F.explode(_pieces("text")).alias("piece"))
        .join(F.broadcast(common), "piece", "left")
        .groupBy("text", "id")
        .agg(
            F.count(F.lit(1)).cast("int").alias("size"),
            F.bit_xor(F.when(in_low, bit).otherwise(F.lit(0))).alias("low"),
            F.bit_xor(F.when(in_low, F.lit(0)).otherwise(bit)).alias("high"),
            F.sort_array(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), spot.alias("piece")))).alias("pieces"),
        )
    )
    # Short texts may share fewer pieces: all texts get the same further ones, as their most common.
    padded = F.concat(F.col("pieces.piece"), F.array(*(F.xxhash64(F.lit(i)) for i in range(_SHARED))))
    rarest = F.slice(padded, 1, F.col("size") - F.ceil(F.col("size") * min_likeness - 1e-9).cast("int") + _SHARED)
    pairs = f"""flatten(transform(rarest, (b, i) -> transform(
        filter(slice(rarest, 1, i), a -> pmod(a, {_SHARED - 1}) = pmod(b, {_SHARED - 1})), a -> struct(i as last, xxhash64(a, b) as pair))))"""
    return ranked.select("id", "size", "low", "high", rarest.alias("rarest")).select("id", "size", "low", "high", F.inline(F.expr(pairs)))


def likely_same_guest(customers: DataFrame, loyalty_signups: DataFrame, min_likeness: float = MIN_LIKENESS) -> DataFrame:
    """Each sign-up with every account whose name and email are at least ``min_likeness`` alike.

    ``likeness`` is the number of different three-character pieces in both texts
    over those in either, ignoring case and padding. A sign-up may have several
    rows or none; those without an email take no part.
    """
    signups, accounts = _texts(loyalty_signups, "signup_id"), _texts(customers, "customer_id")
    # Equal texts are looked up once, under one of their ids.
    typed = signups.groupBy("text").agg(F.min("signup_id").alias("id"))
    known = accounts.groupBy("text").agg(F.min("customer_id").alias("id"))
    common = _common_pieces(typed.unionByName(known))
    t, k = (_rare_pairs(texts, common, min_likeness).alias(name) for texts, name in ((typed, "t"), (known, "k")))

    sizes = F.col("t.size") + F.col("k.size")
    least = F.ceil(sizes * (min_likeness / (1 + min_likeness)) - 1e-9)  # pieces that texts of these sizes must share
    different_bits = sum(F.bit_count(F.col(f"t.{half}").bitwiseXOR(F.col(f"k.{half}"))) for half in ("low", "high"))
    found = (
        t.join(k, F.col("t.pair") == F.col("k.pair"))
        .where(different_bits <= sizes - 2 * least)
        .where((F.col("t.last") < F.col("t.size") - least + _SHARED) & (F.col("k.last") < F.col("k.size") - least + _SHARED))
        .select(F.col("t.id").alias("typed_id"), F.col("k.id").alias("known_id"))
        .distinct()
    )
    shared = F.size(F.array_intersect("typed_pieces", "known_pieces"))
    alike = (
        found.join(typed.select(F.col("id").alias("typed_id"), F.col("text").alias("typed")), "typed_id")
        .join(known.select(F.col("id").alias("known_id"), F.col("text").alias("known")), "known_id")
        .select("typed", "known", _pieces("typed").alias("typed_pieces"), _pieces("known").alias("known_pieces"))
        .select("typed", "known", (shared / (F.size("typed_pieces") + F.size("known_pieces") - shared)).alias("likeness"))
        .where(F.col("likeness") >= min_likeness)
    )
    return (
        alike.join(signups.withColumnRenamed("text", "typed"), "typed")
        .join(accounts.withColumnRenamed("text", "known"), "known")
        .select("signup_id", "customer_id", "likeness")
    )
