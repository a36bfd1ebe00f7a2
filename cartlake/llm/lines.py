"""Removing lines that repeat an earlier line exactly or within a few edits, with built-in functions only.

Of t + 1 disjoint segments of a line, t edits leave one intact, and move it only a little (Li, Deng, Wang and
Feng, "Pass-Join", 2011). So each line is indexed by its segments and its band of lengths, and probes that index
with its substrings at the places where such a segment could stand. Only hashes are shuffled until two
different lines are known to meet.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    call_function,
    col,
    concat,
    count,
    explode,
    expr,
    greatest,
    inline,
    isnull,
    left,
    lit,
    posexplode,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from cartlake.llm.documents import document_key, join_document_results
from cartlake.llm.edit_distance import (
    code_points,
    edit_distance,
    may_be_within,
    parity_sketch,
)
from cartlake.operators.joins import (
    find_skewed_keys,
    lookup,
    sparse_lookup,
    tiled_join,
    filter_by_batch_keys,
)
from cartlake.operators.keyed import top_per_key, union_all
from cartlake.session import run_in_parallel
from cartlake.storage.scratch import Scratch, materialize

# So many of the earliest entries of each index bucket are tried first.
LEADERS = 8
_WHITESPACE = " \t\r\x0b\f"


def _trim_line(line: Column) -> Column:
    padded = lit(_WHITESPACE).contains(left(line, lit(1)))
    for blank in _WHITESPACE:
        padded |= line.endswith(blank)
    return when(padded, btrim(line, lit(_WHITESPACE))).otherwise(line)


def _length_band(length: Column, edits: int) -> Column:
    """The shortest length of a band. Bands grow with the length, and are so wide that a line probes at most two."""
    spare = greatest(
        F.length(F.bin(greatest(length, lit(0)))) - 3, lit((2 * edits - 1).bit_length())
    )
    return call_function(
        "shiftleft", call_function("shiftright", greatest(length, lit(0)), spare), spare
    )


def _segment_keys(band: Column, edits: int) -> Column:
    """The keys with which a ``line`` probes a band. If that is its own, the first ``edits + 1`` are its segments.

    Some intact segment has no more edits before it than segments, and no more after it. Each segment is therefore
    measured from the nearer end of the line, and sought as many places to either side as it has segments there.
    """
    width = call_function("div", band, lit(edits + 1))
    places = [
        (shift, i)
        for i in range(edits + 1)
        for shift in range(-min(i, edits - i), min(i, edits - i) + 1)
    ]

    def key(shift: int, i: int) -> Column:
        start = i * width if i <= edits - i else col("length") - (edits + 1 - i) * width
        return xxhash64(band, lit(i), substr("line", start + (shift + 1), width))

    return array(
        *(key(shift, i) for shift, i in sorted(places, key=lambda place: abs(place[0])))
    )


def _compute_signatures(docs: DataFrame, edits: int, min_length: int) -> DataFrame:
    """The ``place``, a 128-bit ``digest`` and the probe ``keys`` of every line that is not blank."""
    lines = docs.select(document_key(), "text").select(
        "document", posexplode(split("text", "\n"))
    )
    lines = lines.select(
        expr("struct(document, pos AS line) AS place"),
        _trim_line(col("col")).alias("line"),
    )
    lines = lines.where("line != ''").withColumn("length", F.length("line"))
    below, own, above = (
        _length_band(col("length") + change, edits) for change in (-edits, 0, edits)
    )
    lines = lines.withColumns({"band": own, "next_band": below + above - own})
    further = when(
        col("next_band") != col("band"), _segment_keys(col("next_band"), edits)
    ).otherwise(array())
    keys = when(
        col("length") >= min_length, concat(_segment_keys(col("band"), edits), further)
    )
    digest = struct(
        xxhash64("line").alias("high"), xxhash64("length", "line").alias("low")
    )
    return lines.select("place", digest.alias("digest"), keys.alias("keys"))


def _find_exact_duplicates(signatures: DataFrame, scratch: Scratch) -> DataFrame:
    firsts = signatures.groupBy("digest").agg(
        F.min("place").alias("earlier"), count("*").alias("copies")
    )
    firsts = scratch.keep(firsts.where("copies > 1"))
    repeats = sparse_lookup(signatures.drop("keys"), firsts, "digest", "inner").where(
        "place > earlier"
    )
    return repeats.select("place", "earlier", lit(0).alias("distance"))


def _find_candidates(
    docs: DataFrame, signatures: DataFrame, edits: int, scratch: Scratch
) -> DataFrame:
    """The first copy of each line that meets a different line in the index, with its text and the keys that meet."""
    keys = signatures.select("place", "digest", posexplode("keys").alias("pos", "key"))
    keys = keys.withColumn("indexed", col("pos") <= edits)
    meets = expr("any(indexed) AND min(digest.high) != max(digest.high) AS meets")
    shared = scratch.keep(keys.groupBy("key").agg(meets).where("meets"))
    firsts = filter_by_batch_keys(shared, "key")(keys).groupBy("digest")
    firsts = firsts.agg(
        F.min("place").alias("place"), expr("collect_set(struct(key, indexed)) AS keys")
    )
    wanted = scratch.keep(
        firsts.groupBy("place.document").agg(
            expr("collect_list(struct(place, keys)) AS wanted")
        )
    )

    texts = join_document_results(docs.select("doc_id", "text"), wanted, "inner")
    texts = texts.select("wanted", split("row.text", "\n").alias("lines"))
    fetched = transform(
        "wanted", lambda one: one.withField("line", col("lines")[one["place"]["line"]])
    )
    lines = (
        texts.select(inline(fetched))
        .dropDuplicates(["place"])
        .withColumn("line", _trim_line(col("line")))
    )
    sketch = parity_sketch(code_points(col("line")))
    summary = struct("place", F.length("line").alias("length"), sketch.alias("sketch"))
    return scratch.keep(lines.select("place", "line", "keys", summary.alias("own")))


def _probe_large_buckets(
    suspects: DataFrame,
    longer: DataFrame,
    settled: DataFrame,
    edits: int,
    scratch: Scratch,
) -> DataFrame:
    """Each unsettled probe of the ``longer`` buckets with every entry that could still match it.

    These buckets are split further: t edits touch at most 2t of 2t + 1 groups of characters, so near lines agree
    in their projection onto one group. What is still crowded then is cut into tiles for many tasks.
    """

    def projection(group: int) -> Column:
        return xxhash64(
            lit(group),
            F.filter("points", lambda point: point % (2 * edits + 1) == group),
        )

    members = filter_by_batch_keys(longer, "key")(
        suspects.select("own", "line", inline("keys"))
    )
    members = members.groupBy("own.place", "own", "line").agg(
        expr("collect_list(struct(key, indexed)) AS keys")
    )
    members = members.join(settled, "place", "left").withColumn(
        "points", code_points(col("line"))
    )
    members = members.withColumn(
        "projection", explode(array(*map(projection, range(2 * edits + 1))))
    )
    members = members.select(
        "own", "projection", isnull("distance").alias("open"), inline("keys")
    )
    members = scratch.keep(
        members.select(
            "own", "open", "indexed", xxhash64("key", "projection").alias("key")
        )
    )
    probes = members.where("open").select("key", "own")
    entries = members.where("indexed").selectExpr("key", "own AS other")
    return tiled_join(
        probes,
        entries,
        ["key"],
        scratch.keep(find_skewed_keys(probes, entries, ["key"])),
    )


def _verified(candidates: DataFrame, suspects: DataFrame, edits: int) -> DataFrame:
    """For each ``place`` among pairs of ``own`` and ``other``, the first ``earlier`` one that is truly near."""
    plausible = (col("other.place") < col("own.place")) & may_be_within(
        col("own"), col("other"), edits
    )
    pairs = (
        candidates.where(plausible)
        .selectExpr("own.place", "other.place AS earlier")
        .distinct()
    )
    pairs = lookup(
        pairs,
        suspects.selectExpr("place AS earlier", "line AS earlier_line"),
        "earlier",
        "inner",
    )
    pairs = lookup(pairs, suspects.select("place", "line"), "place", "inner")
    pairs = pairs.withColumn(
        "distance", edit_distance(col("line"), col("earlier_line"), edits)
    )
    first = expr(
        f"min(if(distance <= {edits}, struct(earlier, distance), NULL)) AS first"
    )
    return (
        pairs.groupBy("place")
        .agg(first)
        .where("first IS NOT NULL")
        .select("place", "first.*")
    )


def _find_near_duplicates(
    docs: DataFrame, signatures: DataFrame, edits: int, scratch: Scratch
) -> DataFrame:
    """A probe first meets the earliest entries of its bucket, which settles most of a large group of near copies."""
    suspects = _find_candidates(docs, signatures, edits, scratch)
    probes = suspects.select("own", inline("keys"))
    entries = probes.where("indexed").selectExpr("key", "own AS other")
    heads = scratch.keep(
        top_per_key(entries, ["key"], [col("other.place")], LEADERS + 1)
    )
    leaders = heads.where(col("rank") <= LEADERS)
    longer = heads.where(col("rank") > LEADERS)
    settled = scratch.keep(
        _verified(lookup(probes, leaders, "key", "inner"), suspects, edits)
    )
    if longer.isEmpty():
        return settled
    return settled.unionByName(
        _verified(
            _probe_large_buckets(suspects, longer, settled, edits, scratch),
            suspects,
            edits,
        )
    )


def _deduplicate_lines(docs: DataFrame, edits: int, min_length: int) -> DataFrame:
    """Each ``row``, its ``repeats`` in order of line, and the ``text`` without them."""
    with Scratch(docs.sparkSession, "lines") as scratch:
        signatures = scratch.keep(_compute_signatures(docs, edits, min_length))
        found = run_in_parallel(
            docs.sparkSession,
            lambda: _find_exact_duplicates(signatures, scratch),
            lambda: _find_near_duplicates(docs, signatures, edits, scratch),
        )
        repeat = "struct(place.line, earlier.document.doc_id AS of_doc_id, earlier.line AS of_line, distance)"
        repeats = union_all(found).groupBy("place.document")
        repeats = materialize(
            repeats.agg(expr(f"sort_array(collect_set({repeat})) AS repeats")),
            "repeats",
        )

    marked = join_document_results(docs, repeats).withColumn(
        "lines", split("row.text", "\n")
    )
    kept = "transform(array_except(sequence(0, size(lines) - 1), repeats.line), number -> lines[number])"
    return marked.withColumn(
        "text", expr(f"if(repeats IS NULL, row.text, array_join({kept}, '\\n'))")
    )


def find_repeated_lines(
    docs: DataFrame, edits: int = 2, min_length: int = 20
) -> DataFrame:
    """``doc_id``, the ``text`` without repeated lines, ``n_lines``, ``n_removed``, and what each one ``repeats``.

    A line is removed if any earlier line of the input, by id and then by position, is equal to it, or if both have
    ``min_length`` characters and are within ``edits`` insertions, deletions and substitutions. Lines end at a line
    feed, count from 0, and are compared without the white space around them. Blank lines always stay.

    Every row gets one result row. A null text stays null and has no lines; a text may become empty. A null id is
    the earliest. Rows of the same id and text are one document and get the same result. Other columns are ignored.
    """
    return _deduplicate_lines(
        docs.select("doc_id", "text"), edits, min_length
    ).selectExpr(
        "row.doc_id",
        "text",
        "bigint(greatest(size(lines), 0)) AS n_lines",
        "bigint(greatest(size(repeats), 0)) AS n_removed",
        "coalesce(repeats, array()) AS repeats",
    )


def remove_repeated_lines(
    docs: DataFrame, edits: int = 2, min_length: int = 20
) -> DataFrame:
    """Every row with all its columns, and with the text that ``find_repeated_lines`` leaves of it."""
    marked = _deduplicate_lines(docs, edits, min_length)
    return marked.select(col("row").withField("text", col("text")).alias("row")).select(
        "row.*"
    )
