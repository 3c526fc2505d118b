"""Candidate generation for set similarity joins, using signatures and sketches instead of the tokens.

A posting is a (signature, set) pair. A set's sketch has one bit for each of 512 hash buckets, holding the
parity of the set's token count in that bucket. The Hamming distance between two sketches is a lower bound
on the size of the sets' symmetric difference (Sandes, Teodoro and Melo, "Bitmap Filter", 2020). None of
the filters here produces false negatives.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, greatest, least

from tractloom.operators.skew import join_groups

SKETCH_WORDS = 8


def compute_parity_sketches(
    tokens: np.ndarray, set_indices: np.ndarray, n_sets: int
) -> np.ndarray:
    """Return each set's parity sketch as a row of ``SKETCH_WORDS`` 64-bit words."""
    word, bit = np.divmod(
        (tokens >> np.uint64(32)).astype(np.int64) % (64 * SKETCH_WORDS), 64
    )
    sketches = np.zeros(n_sets * SKETCH_WORDS, np.int64)
    np.bitwise_xor.at(sketches, set_indices * SKETCH_WORDS + word, 1 << bit)
    return sketches.reshape(n_sets, SKETCH_WORDS)


def find_signature_hubs(sets: DataFrame) -> DataFrame:
    """Return the signatures that may yield a candidate pair, with the minimum rank of their sets as ``hub``."""
    aggs = (
        "min(rank) AS hub",
        "count(*) AS n_sets",
        "min(n_shingles) AS least_size",
        "max(reach) AS most_reach",
    )
    return (
        _explode_postings(sets)
        .groupBy("signature")
        .agg(*map(expr, aggs))
        .filter("n_sets > 1 AND least_size <= most_reach")
    )


def get_candidate_postings(sets: DataFrame, hubs: DataFrame) -> DataFrame:
    """Return the postings that pass the length filter or belong to the hub set, joined with ``hubs``."""
    joined = join_groups(
        _explode_postings(sets), hubs, ["signature"], "n_sets", "set_id", "inner"
    )
    return joined.filter(
        "rank = hub OR (least_size <= reach AND n_shingles <= most_reach)"
    )


def _explode_postings(sets: DataFrame) -> DataFrame:
    # Rank sets by the number of shingles found in no other set. A tie only merges the two hubs' groups.
    rank_sql = "shiftleft(least(n_private, 127), 56) + shiftrightunsigned(xxhash64(set_id), 8) AS rank"
    set_columns = "set_id", "n_shingles", "n_private", "sketch"
    ranked = sets.selectExpr(
        *set_columns, rank_sql, "arrays_zip(signatures, reaches) AS postings"
    )
    return ranked.selectExpr(
        *set_columns, "rank", "inline(postings) AS (signature, reach)"
    )


def candidate_pairs(
    members: DataFrame, postings: DataFrame, threshold: Fraction, sets_per_side: int
) -> DataFrame:
    """Return the distinct pairs of members that share a signature, are not yet linked and pass all filters.

    ``members`` lists the sets in each hub's group. At least one side of a pair, the ``visitor``, must have a
    non-null ``party``. The result holds the ``hub``, ``party`` and ``slice`` the pair is assigned to, and
    each side's ``set_id`` and ``node``. To limit skew, the self-join on a frequent signature is split into
    tiles of about ``sets_per_side`` sets on each side.
    """
    tiled = postings.join(members.drop("n_shingles"), ["hub", "set_id"]).selectExpr(
        "signature",
        "struct(hub, party, slice, set_id, node, n_shingles, n_private, reach, sketch) AS member",
        f"ceil(n_sets / {sets_per_side:d}) AS n_columns",
        f"least(ceil(n_sets / {sets_per_side:d}), n_parties) AS n_rows",
    )
    left = tiled.filter("member.party IS NOT NULL").selectExpr(
        "signature",
        "member AS visitor",
        "pmod(xxhash64(member.set_id), n_rows) AS tile_row",
        "explode(sequence(0, n_columns - 1)) AS tile_column",
    )
    right = tiled.selectExpr(
        "signature",
        "member AS host",
        "explode(sequence(0, n_rows - 1)) AS tile_row",
        "pmod(xxhash64(member.set_id), n_columns) AS tile_column",
    )
    pairs = (
        left.join(right.hint("merge"), ["signature", "tile_row", "tile_column"])
        .filter(_candidate_filter_sql(threshold))
        .filter(
            "visitor.node != host.node AND (host.party IS NULL OR visitor.set_id < host.set_id)"
        )
    )
    sides_sql = ", ".join(
        f"struct({side}.set_id, {side}.node) AS {side}" for side in ("visitor", "host")
    )
    min_assignment = expr(
        f"min(struct(visitor.hub, visitor.party, host.slice, {sides_sql})) AS place"
    )
    id_columns = "visitor.set_id", "host.set_id"
    return (
        pairs.groupBy(least(*id_columns), greatest(*id_columns))
        .agg(min_assignment)
        .select("place.*")
    )


def _candidate_filter_sql(threshold: Fraction) -> str:
    hamming_sql = " + ".join(
        f"bit_count(visitor.sketch[{word}] ^ host.sketch[{word}])"
        for word in range(SKETCH_WORDS)
    )
    max_diff_ratio = (1 - threshold) / (1 + threshold)
    return f"""host.n_shingles <= visitor.reach AND visitor.n_shingles <= host.reach
        AND (visitor.n_private + host.n_private + {hamming_sql}) * {max_diff_ratio.denominator}
            <= (visitor.n_shingles + host.n_shingles) * {max_diff_ratio.numerator}"""
