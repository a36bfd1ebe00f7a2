"""Column expressions for bounded edit distance between strings, measured in code points."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    bitwise_not,
    call_function,
    expr,
    get,
    getbit,
    least,
    length,
    lit,
    reverse,
    sequence,
    shiftright,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)

# The band of 2 * max_edits + 1 bits, plus a carry bit, must fit in a positive long.
MAX_EDITS = 30


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, no matter how often ``body`` references it."""
    return transform(array(value), body)[0]


def code_points(text: Column) -> Column:
    """Convert a string to an array of Unicode code points."""
    return when(text != "", transform(split(text, ""), F.ascii)).otherwise(array())


def parity_sketch(codes: Column) -> Column:
    """Build 64-bit masks of the character (``singles``) and bigram (``pairs``) buckets that have odd counts."""
    one = lit(1).cast("long")

    def update_sketch(sketch: Column, code: Column) -> Column:
        return struct(
            sketch["singles"]
            .bitwiseXOR(call_function("shiftleft", one, code))
            .alias("singles"),
            sketch["pairs"]
            .bitwiseXOR(call_function("shiftleft", one, F.hash(sketch["last"], code)))
            .alias("pairs"),
            code.alias("last"),
        )

    return aggregate(
        codes, expr("struct(0L AS singles, 0L AS pairs, 0 AS last)"), update_sketch
    )


def may_be_within(a: Column, b: Column, max_edits: int) -> Column:
    """Check a necessary condition for a distance of at most ``max_edits``, on structs of ``length`` and ``sketch``.

    A substitution flips at most two ``singles`` bits and four ``pairs`` bits; an insertion or deletion flips
    at most one and three, respectively.
    """
    length_diff = F.abs(a["length"] - b["length"])
    singles, pairs = (
        bit_count(a["sketch"][name].bitwiseXOR(b["sketch"][name]))
        for name in ("singles", "pairs")
    )
    return (
        (length_diff <= max_edits)
        & (singles + length_diff <= 2 * max_edits)
        & (pairs + length_diff <= 4 * max_edits)
    )


def _strip_prefix_and_reverse(pair: Column) -> Column:
    """Strip the common prefix, found by binary search, from both strings and reverse the remainders."""
    min_length = least(length(pair["a"]), length(pair["b"]))
    steps = transform(
        sequence(length(F.bin(min_length)), lit(1)),
        lambda bits: F.pow(2, bits - 1).cast("int"),
    )

    def extend_prefix(prefix_length: Column, step: Column) -> Column:
        a, b = (substr(pair[side], prefix_length + 1, step) for side in "ab")
        return when(a == b, prefix_length + step).otherwise(prefix_length)

    def reverse_suffixes(prefix_length: Column) -> Column:
        return struct(
            *(
                reverse(substr(pair[side], prefix_length + 1)).alias(side)
                for side in "ab"
            )
        )

    return aggregate(steps, lit(0), extend_prefix, reverse_suffixes)


def _banded_distance(pair: Column, max_edits: int) -> Column:
    """Run Myers' bit-parallel algorithm on a diagonal band (Hyyrö, 2003) for two arrays of code points.

    In the column for ``b[j]``, bit ``i`` represents ``a[j - max_edits + i]``. The state fields ``rises`` and
    ``falls`` hold the positive and negative vertical deltas (VP and VN in the paper), and ``distance`` tracks
    the diagonal that ends in the last cell. HP and HN are the horizontal deltas; D0 marks zero diagonal deltas.
    """
    a, b = pair["a"], pair["b"]
    band_mask = 2 ** (2 * max_edits + 1) - 1
    length_diff = size(a) - size(b)

    def make_state(vp: Column, vn: Column, distance: Column, j: Column) -> Column:
        return struct(
            vp.alias("rises"),
            vn.alias("falls"),
            distance.alias("distance"),
            j.alias("column"),
        )

    def process_column(state: Column, code: Column) -> Column:
        vp = state["rises"]
        vn = state["falls"]
        j = state["column"]
        bits = (
            get(a, j + (i - max_edits)).eqNullSafe(code).cast("long") * 2**i
            for i in range(2 * max_edits + 1)
        )

        def compute_d0(match_mask: Column) -> Column:
            carry_bits = (match_mask.bitwiseAND(vp) + vp).bitwiseXOR(vp)
            return carry_bits.bitwiseOR(match_mask).bitwiseOR(vn).bitwiseAND(band_mask)

        def advance_state(d0: Column) -> Column:
            hp = vn.bitwiseOR(bitwise_not(d0.bitwiseOR(vp)))
            hn = d0.bitwiseAND(vp)
            shifted_d0 = shiftright(d0, 1)
            next_vp = hn.bitwiseOR(bitwise_not(shifted_d0.bitwiseOR(hp))).bitwiseAND(
                band_mask
            )
            distance = state["distance"] + 1 - getbit(d0, length_diff + max_edits)
            return make_state(next_vp, shifted_d0.bitwiseAND(hp), distance, j + 1)

        next_state = _let(
            _let(reduce(Column.bitwiseOR, bits), compute_d0), advance_state
        )
        return when(state["distance"] > max_edits, state).otherwise(next_state)

    initial_vn = lit(2**max_edits - 1).cast("long")
    initial_state = make_state(
        initial_vn.bitwiseXOR(band_mask), initial_vn, F.abs(length_diff), lit(0)
    )
    return aggregate(
        b,
        initial_state,
        process_column,
        lambda state: least(state["distance"], lit(max_edits + 1)),
    )


def edit_distance(a: Column, b: Column, max_edits: int) -> Column:
    """Return the Levenshtein distance between two strings, capped at ``max_edits + 1``."""
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(f"the number of edits must be from 0 to {MAX_EDITS}")
    stripped = _let(
        _let(struct(a.alias("a"), b.alias("b")), _strip_prefix_and_reverse),
        _strip_prefix_and_reverse,
    )
    codes = _let(
        stripped,
        lambda pair: struct(*(code_points(pair[side]).alias(side) for side in "ab")),
    )
    return _let(codes, lambda pair: _banded_distance(pair, max_edits))
