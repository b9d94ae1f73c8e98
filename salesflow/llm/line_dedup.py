"""Line deduplication: exact copies and lines within a small edit distance.

Of lines that repeat across the corpus only the first stays. A near copy has the
same numbers and differs in at most one word of 20; in a line of fewer words
the change is also at most one code point of 20. Near copies are found by a
segment-partition join: a line has segments of words, one more than words may
differ, so one of them is unchanged. Half of them count from its start, half from its
end. Words inserted or left out before a segment move it, so each line is also looked up
at the places where its segments may have moved. Lines of one or two words are
split by code points as well. In long lines, where such places would be many, every
long enough run of words marks one of its segments by itself. Lines that share a segment
are verified with a banded bit-parallel edit distance.

A line goes only if a line near it stays: of a chain of lines, each near the
next, every other one stays.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesflow.llm.storage import written

# Shorter lines are near each other by chance; only their exact copies go.
MIN_CHARS = 20
# One word, and in shorter lines one code point, of so many may differ.
UNITS_PER_EDIT = 20
# Edits that a band of 64 bits shows.
BAND_EDITS = 31
# Words of a segment, few enough that a line has room for one more than words may differ. Lines too short for two are halved.
SEGMENT = 12
# From so many words on, near lines share a run of 18 words, which holds 7 segments; the least key of each 7 is kept.
# Lines up to the second length, which may be near shorter ones, are looked up in both ways.
LONG, BOTH_WAYS, SEGMENTS_OF_RUN = 180, 200, 7
# Lines that a segment's other holders are compared with at first; as many times more in each further round.
FIRST_HOLDERS, MORE_HOLDERS = 8, 8
VERIFIED_CELLS = 4_000_000
# Bits that tell which hashes are wanted: 8 MB, however many there are.
MARKS = 1 << 26
# Any odd numbers without a pattern do.
BASE, MIXER = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


# Lines whose words are hashed at once.
HASHED_LINES = 2000


def numbered(docs: DataFrame) -> DataFrame:
    """(version, row) of the documents; the version tells rows of one doc_id with different texts apart.

    Rows without doc_id are numbered instead, and written once so that every reader sees the same numbers.
    """
    named = docs.where("doc_id IS NOT NULL").select(F.xxhash64("text").alias("version"), F.struct("*").alias("row"))
    unnamed = docs.where("doc_id IS NULL").select(F.monotonically_increasing_id().alias("version"), F.struct("*").alias("row"))
    return named.union(written(unnamed, "unnamed-rows"))


def lines_of(rows: DataFrame) -> DataFrame:
    """(place, line, id, check) of the lines that are not blank; id and check are independent hashes.

    Places sort by doc_id, then by line. Only copies of a document under one
    doc_id share their places; rows without doc_id come last, each on its own.
    """
    texts = rows.select("row.doc_id", "version", F.col("row.text").alias("text"))
    lines = texts.select("doc_id", "version", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "version", "line_no")
    lines = lines.select(place.alias("place"), "line")
    # Most lines begin with a printable character, which spares the slower pattern.
    return lines.where(F.expr("left(line, 1) BETWEEN '!' AND '~'") | F.col("line").rlike(r"(?U)\S")).select(
        "*", F.xxhash64("line").alias("id"), F.xxhash64(F.concat(F.lit("\n"), "line")).alias("check"))


def distinct_lines(lines: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """(id, check, first, copies, n, low, high, keys) of every different line: its first place, words, their marks and its segments' keys.

    Lines with different numbers share no key. Lines under `min_chars` code points have none.
    """
    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, HASHED_LINES):
                part = batch.slice(start, HASHED_LINES)
                n, low, high, keys = segment_keys(part.column("line"), min_chars)
                yield pa.RecordBatch.from_arrays([*part.columns[:3], pa.array(n), pa.array(low), pa.array(high), keys], schema.names)

    inputs = lines.select("id", "check", "place", "line")
    schema = T.StructType([*inputs.schema.fields[:3], *(T.StructField(c, T.LongType()) for c in ("n", "low", "high")),
                           T.StructField("keys", T.ArrayType(T.LongType()))])
    return inputs.mapInArrow(keyed, schema).groupBy("id", "check").agg(
        F.min("place").alias("first"), F.count("*").alias("copies"), *(F.first(c).alias(c) for c in ("n", "low", "high", "keys")))


def segment_keys(lines: pa.Array, min_chars: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.ListArray]:
    """The number of words of each line, two sets of 64 marks, of which each word turns over one, and the keys of its segments."""
    words = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(lines))
    starts = words.offsets.to_numpy().astype(np.int64)
    n = np.diff(starts)
    different = words.values.dictionary_encode()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, different.dictionary.to_numpy(zero_copy_only=False)), np.uint64)[different.indices.to_numpy()]

    mark = np.uint64(1) << (hashes & np.uint64(63))
    upper = (hashes >> np.uint64(6)) & np.uint64(1) == 1
    low, high = (np.bitwise_xor.reduceat(np.where(x, mark, np.uint64(0)), starts[:-1]).view(np.int64) for x in (~upper, upper))

    numbers = np.zeros(len(lines), np.uint64)
    numbered_lines = np.flatnonzero(pc.match_substring_regex(lines, "[0-9]").to_numpy(zero_copy_only=False))
    digits = pc.utf8_trim(pc.replace_substring_regex(lines.take(pa.array(numbered_lines)), "[^0-9]+", " "), " ")
    numbers[numbered_lines] = [xxhash.xxh3_64_intdigest(d) for d in digits.to_pylist()]

    sizes = pc.utf8_length(lines).to_numpy().astype(np.int64)
    enough = np.flatnonzero(sizes >= min_chars)
    line, keys = unit_keys(hashes, starts, enough)
    # Where one word is the whole line or half of it, a changed word leaves no other to find it by.
    few = enough[n[enough] <= 2]
    points = np.frombuffer("".join(lines.take(pa.array(few)).to_pylist()).encode("utf-32-le"), "<u4").astype(np.uint64) * MIXER
    few_line, few_keys = unit_keys(points ^ (points >> np.uint64(32)), np.concatenate([[0], np.cumsum(sizes[few])]), np.arange(len(few)))
    line, keys = np.concatenate([line, few[few_line]]), np.concatenate([keys, few_keys + BASE])

    keys = keys + numbers[line]
    order = np.argsort(line, kind="stable")
    offsets = np.concatenate([[0], np.cumsum(np.bincount(line, minlength=len(lines)))]).astype(np.int32)
    return n, low, high, pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys[order].view(np.int64)))


def segment_places(edits: int) -> list[tuple[int, int]]:
    """(segment, offset) of all places to look at in a line that may have so many edits.

    Segments count from 1 at the start and from -1 at the end, and so do offsets. Of `edits` + 1
    segments there is always an unchanged one, the i-th from its side, with at most i - 1 edits before
    it on that side, so it has moved by i - 1 at most.
    """
    return [(side * i, (i - 1) * SEGMENT + moved if side > 0 else moved - i * SEGMENT)
            for side, count in ((1, edits // 2 + 1), (-1, (edits + 1) // 2)) for i in range(1, count + 1) for moved in range(1 - i, i)]


PLACES = [segment_places(edits) for edits in range(BOTH_WAYS // (UNITS_PER_EDIT - 1) + 1)]
PLACE_COUNTS = np.array([len(x) for x in PLACES])
PLACE_STARTS = np.cumsum(PLACE_COUNTS) - PLACE_COUNTS
PLACE_SEGMENTS, PLACE_OFFSETS = np.array([x for places in PLACES for x in places], np.int64).T


def unit_keys(hashes: np.ndarray, starts: np.ndarray, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(line, key) of the segments of `lines`, whose units, words or code points, have `hashes` from `starts` on.

    A line too short for two segments is halved, and once more as if it had a unit less, as one near it may.
    A key is a polynomial in the hashes of a segment, which differences of running sums give for every segment at once.
    """
    powers = np.multiply.accumulate(np.full(len(hashes) + 1, BASE))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers[:-1], dtype=np.uint64)])
    n = (starts[1:] - starts[:-1])[lines]
    parts = []
    for size in (n, n - 1):
        short = (n <= 2 * SEGMENT) & (size > 1) & (size < 2 * SEGMENT)
        at, half = lines[short], size[short] // 2
        parts += [(at, starts[at], half, size[short] * 4096 + 1), (at, starts[at + 1] - half, half, size[short] * 4096 - 1)]
    long = (n >= 2 * SEGMENT) & (n < BOTH_WAYS)
    # A line near this one may be longer by its edits, and so have more of them.
    edits = n[long] // (UNITS_PER_EDIT - 1)
    count = PLACE_COUNTS[edits]
    place = np.arange(count.sum()) + np.repeat(PLACE_STARTS[edits] - np.cumsum(count) + count, count)
    at, segment = np.repeat(lines[long], count), PLACE_SEGMENTS[place]
    parts.append((at, np.where(segment > 0, starts[at], starts[at + 1]) + PLACE_OFFSETS[place],
                  np.full(len(at), SEGMENT), 2 * SEGMENT * 4096 + segment))
    line, begin, width, kind = (np.concatenate(x).astype(np.int64) for x in zip(*parts))
    # Scaled to the same power, equal units have equal keys wherever they stand.
    keys = (sums[begin + width] - sums[begin]) * powers[len(hashes) - begin] * inverse_power(len(hashes))
    keys += kind.astype(np.uint64) * MIXER
    longest = lines[n >= LONG]
    if not len(longest):
        return line, keys
    long_line, long_keys = marked_segments((sums[SEGMENT:] - sums[:-SEGMENT]) * powers[:SEGMENT - 1:-1] * inverse_power(len(hashes)), starts, longest)
    return np.concatenate([line, long_line]), np.concatenate([keys, long_keys])


def marked_segments(segments: np.ndarray, starts: np.ndarray, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(line, key) of the segments that have the least mixed key of any SEGMENTS_OF_RUN in a row, given the key of each place's segment."""
    mixed = segments * MIXER
    mixed = (mixed ^ (mixed >> np.uint64(32))) * MIXER
    runs = len(mixed) - SEGMENTS_OF_RUN + 1
    least = mixed[:runs].copy()
    for i in range(1, SEGMENTS_OF_RUN):
        np.minimum(least, mixed[i:i + runs], out=least)
    count = (starts[1:] - starts[:-1])[lines] - SEGMENT - SEGMENTS_OF_RUN + 2
    line = np.repeat(lines, count)
    keys = least[np.arange(len(line)) + np.repeat(starts[lines] - np.cumsum(count) + count, count)]
    # Runs side by side mostly share their least segment.
    first = np.ones(len(keys), bool)
    first[1:] = (keys[1:] != keys[:-1]) | (line[1:] != line[:-1])
    return line[first], keys[first]


def inverse_power(n: int) -> np.uint64:
    """What undoes `n` multiplications by BASE, modulo 2 ** 64."""
    return np.uint64(pow(int(BASE), -n, 1 << 64))


def near_lines(distinct: DataFrame, lines: DataFrame) -> DataFrame:
    """(a, b): ids of different lines that are near each other, b the earlier one.

    `distinct` is as `distinct_lines` gives it, `lines` has (id, line), repeats
    allowed. Every pair is there, but for those of a line that is sure to go with the
    lines after it, which decide nothing: a large group of near copies is compared with its
    first lines only. What is left of a group is compared with more of its lines in
    each round, until no line has an earlier one that it was not compared with.
    """
    keys = distinct.select("id", F.explode(F.array_distinct("keys")).alias("key"))
    # Most segments stand in one line only. Counting the bare keys first leaves few to join with anything else.
    shared = written(keys.groupBy("key").count().where("count > 1").select("key"), "line-segments")
    held = written(likely(keys, "key", shared).join(shared, "key"), "segment-holders").join(distinct.select("id", "n", "low", "high", "first"), "id")
    held = written(held, "held-segments")
    texts = written(likely(lines.select("id", "line"), "id", held).groupBy("id").agg(F.min("line").alias("line")), "held-lines")

    @F.pandas_udf("boolean")
    def close(x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series(are_near(x.tolist(), y.tolist()))

    # An edit takes one word and adds another at most, so it turns over two marks.
    edits = f"greatest(1, greatest(n, f.n) div {UNITS_PER_EDIT})"
    links, holders = None, FIRST_HOLDERS
    parts = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    while True:
        place = F.row_number().over(Window.partitionBy("key").orderBy("first", "id"))
        firsts = written(held.withColumn("nth", place).where(F.col("nth") <= holders).drop("nth"), "first-holders")
        found = held.join(firsts.select("key", F.struct("first", "id", "n", "low", "high").alias("f")), "key").where(
            f"struct(first, id) > struct(f.first, f.id) AND abs(n - f.n) <= {edits} AND bit_count(low ^ f.low) + bit_count(high ^ f.high) <= 2 * {edits}")
        pairs = written(found.selectExpr("id AS later", "f.id AS earlier").distinct(), "line-pairs")
        # Pairs are short rows but long work: they are dealt to all cores by number, not by size.
        sides = pairs.repartition(parts, "later", "earlier").join(texts.select(F.col("id").alias("later"), F.col("line").alias("x")), "later").join(
            texts.select(F.col("id").alias("earlier"), F.col("line").alias("y")), "earlier")
        near = written(sides.where(close("x", "y")).select("later", "earlier"), "near-lines")
        links = near if links is None else links.union(near).distinct()

        beyond = written(held.join(firsts.select("key", "id"), ["key", "id"], "left_anti").select("key", "id"), "later-holders")
        if beyond.isEmpty():
            return links.toDF("a", "b")
        unsettled = beyond.select("id").union(links.select("later")).distinct()
        stay = links.select(F.col("earlier").alias("id")).distinct().join(unsettled, "id", "left_anti")
        go = links.join(stay.withColumnRenamed("id", "earlier"), "earlier", "left_semi").select(F.col("later").alias("id")).distinct()
        held = written(held.join(beyond.select("key").distinct(), "key", "left_semi").join(go, "id", "left_anti"), "held-segments")
        holders *= MORE_HOLDERS


def likely(table: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """The rows of `table` whose `column`, a hash, is in `wanted`, and a few others.

    Each wanted hash sets one of MARKS bits. They are small enough to send to every task, so
    most other rows are gone before an exact join shuffles the table.
    """
    word, bit = f"({column} & {MARKS - 1}) div 64", f"cast({column} & 63 AS int)"
    marks = wanted.selectExpr(f"{word} AS word", f"shiftleft(1L, {bit}) AS mark").groupBy("word").agg(F.bit_or("mark").alias("marks"))
    return table.withColumn("word", F.expr(word)).join(F.broadcast(marks), "word").where(f"getbit(marks, {bit}) = 1").select(table.columns)


def near_earlier(links: DataFrame) -> DataFrame:
    """The ids that go, given `links(later, earlier)` between lines near each other.

    A line stays if nothing near it stays before it. Each round settles the lines
    without any undecided line before them and what is near those, so a chain
    of lines takes half as many rounds as it is long.
    """
    gone = links.select(F.col("later").alias("id")).limit(0)
    while not (links := written(links, "line-links")).isEmpty():
        stay = links.select(F.col("earlier").alias("id")).distinct().join(links.select(F.col("later").alias("id")), "id", "left_anti")
        go = written(links.join(stay.withColumnRenamed("id", "earlier"), "earlier", "left_semi").select(F.col("later").alias("id")).distinct(), "gone-lines")
        gone = gone.union(go)
        links = links.join(go.withColumnRenamed("id", "later"), "later", "left_anti").join(
            go.withColumnRenamed("id", "earlier"), "earlier", "left_anti").select("later", "earlier")
    return gone


def dedup_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """The documents without the lines that repeat an earlier one; all rows and columns stay.

    The first of equal lines, by doc_id and place, stays unless a line near it
    stays before it. Lines under `min_chars` code points go only as exact
    copies, and blank lines stay, since they part paragraphs. A text may
    become empty; a null text stays null. `n_chars`, where there is one, is
    the new length of a changed text. Rows with equal doc_id and text are one
    document and stay equal; all others lose only lines of their own. Rows
    without doc_id come after all others. `docs` is read several times.
    """
    rows = numbered(docs)
    lines = lines_of(rows)
    distinct = written(distinct_lines(lines, min_chars), "lines")
    late = near_earlier(near_lines(distinct, lines).toDF("later", "earlier"))
    fates = distinct.select("id", "check", "first", "copies").join(late.withColumn("late", F.lit(True)), "id", "left")
    fates = fates.where("late OR copies > 1").drop("copies")
    drops = (lines.select("id", "check", "place").join(fates, ["id", "check"]).where("late OR place != first")
             .groupBy("place.doc_id", F.col("place.version").alias("of_version")).agg(F.collect_set("place.line_no").alias("drops")))

    found = rows.join(drops, F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("version") == F.col("of_version")), "left")
    # array_except hashes what it leaves out, so texts with many repeated lines take no longer.
    kept = F.expr("""transform(array(split(row.text, '\\n')), lines ->
        array_join(transform(array_except(sequence(0, size(lines) - 1), drops), i -> lines[i]), '\\n'))[0]""")
    found = found.select("row", F.when(F.col("drops").isNull(), F.col("row.text")).otherwise(kept).alias("kept"), "drops")
    columns = []
    for field in docs.schema:
        old = F.col("row")[field.name]
        if field.name == "text":
            old = F.col("kept")
        elif field.name == "n_chars":
            old = F.when(F.col("drops").isNull(), old).otherwise(F.length("kept")).cast(field.dataType)
        columns.append(old.alias(field.name))
    return found.select(columns)


def are_near(xs: list[str], ys: list[str]) -> np.ndarray:
    """Whether each x is a near copy of its y."""
    words = [as_letters(x.split(), y.split()) for x, y in zip(xs, ys)]
    near = within_share([x for x, _ in words], [y for _, y in words])
    short = np.flatnonzero(near & np.array([max(len(x), len(y)) < UNITS_PER_EDIT for x, y in words], bool))
    near[short] = within_share([xs[i] for i in short], [ys[i] for i in short])
    return near


def as_letters(x: list[str], y: list[str]) -> tuple[str, str]:
    """Two lists of words as texts with one letter for each different word."""
    letters = {word: chr(0xE000 + i) for i, word in enumerate(dict.fromkeys(x + y))}
    return "".join(map(letters.__getitem__, x)), "".join(map(letters.__getitem__, y))


def within_share(xs: list[str], ys: list[str]) -> np.ndarray:
    """Whether each x can be turned into its y with the edits that their length allows."""
    limits = np.array([max(1, max(len(x), len(y)) // UNITS_PER_EDIT) for x, y in zip(xs, ys)], np.int64)
    out = np.zeros(len(xs), bool)
    for most in np.unique(limits):
        pairs = np.flatnonzero(limits == most)
        out[pairs] = within_distance([xs[i] for i in pairs], [ys[i] for i in pairs], int(most))
    return out


def within_distance(xs: list[str], ys: list[str], most: int) -> np.ndarray:
    """Whether each x can be turned into its y with at most `most` edits."""
    # Equal beginnings and ends need no edits, and near copies are little else.
    xs, ys = zip(*map(differing, xs, ys)) if len(xs) else ([], [])
    out = np.zeros(len(xs), bool)
    order = sorted(range(len(xs)), key=lambda i: len(xs[i]))
    while order:
        width = len(xs[order[-1]]) + 2 * most + 2
        now, order = order[-max(1, VERIFIED_CELLS // width):], order[:-max(1, VERIFIED_CELLS // width)]
        fits = [i for i in now if abs(len(xs[i]) - len(ys[i])) <= most and letters_apart(xs[i], ys[i]) <= most]
        if most > BAND_EDITS:
            out[fits] = [long_distance(xs[i], ys[i]) <= most for i in fits]
        elif fits:
            out[fits] = _banded(padded([xs[i] for i in fits], width), padded([ys[i] for i in fits], width),
                                np.array([len(xs[i]) for i in fits]), np.array([len(ys[i]) for i in fits]), most) <= most
    return out


def letters_apart(x: str, y: str) -> int:
    """The edits needed at least, whatever the order of letters: a quick bound on the edit distance."""
    in_x, in_y = Counter(x), Counter(y)
    return max((in_x - in_y).total(), (in_y - in_x).total())


def long_distance(x: str, y: str) -> int:
    """The edit distance of two texts, with one bit of a long integer for each letter of `x`."""
    if not x:
        return len(y)
    places: dict[str, int] = {}
    for i, letter in enumerate(x):
        places[letter] = places.get(letter, 0) | 1 << i
    full, last = (1 << len(x)) - 1, 1 << (len(x) - 1)
    rise, fall, distance = full, 0, len(x)
    for letter in y:
        match = places.get(letter, 0)
        diagonal = (((match & rise) + rise) ^ rise) | match | fall
        up, down = fall | (full & ~(diagonal | rise)), diagonal & rise
        distance += bool(up & last) - bool(down & last)
        up, down = up << 1 | 1, down << 1
        rise, fall = (down | ~(diagonal | up)) & full, up & diagonal & full
    return distance


def differing(x: str, y: str) -> tuple[str, str]:
    """Two texts without the beginning and the end that they share."""
    for from_start in (True, False):
        low, high = 0, min(len(x), len(y))
        while low < high:
            middle = (low + high + 1) // 2
            same = x[:middle] == y[:middle] if from_start else x[-middle:] == y[-middle:]
            low, high = (middle, high) if same else (low, middle - 1)
        x, y = (x[low:], y[low:]) if from_start else (x[:len(x) - low], y[:len(y) - low])
    return x, y


def padded(texts: list[str], width: int) -> np.ndarray:
    """Code points, one column per place, from 1; 0 fills the rest."""
    joined = "".join(x.ljust(width, "\0") for x in texts).encode("utf-32-le")
    return np.frombuffer(joined, "<u4").reshape(len(texts), width).T.astype(np.int64) + 1


def _banded(x: np.ndarray, y: np.ndarray, x_size: np.ndarray, y_size: np.ndarray, most: int) -> np.ndarray:
    """Edit distances, right up to `most`, of all pairs at once.

    Bit b of a word stands for row `column - most + b` of the usual distance
    table, so the words slide down its diagonal. They hold where a column
    rises or falls by one from row to row.
    """
    band = 2 * most + 1
    full, top = np.uint64((1 << band) - 1), np.uint64(band - 1)
    one = np.uint64(1)
    rows, n = x.shape
    # In column 0 the rows below 0 rise one by one.
    rise = np.full(n, ((1 << most) - 1) << (most + 1), np.uint64)
    fall = np.zeros(n, np.uint64)
    last = np.full(n, most, np.int64)  # the distance in the band's lowest row
    result = np.where(y_size == 0, x_size, most + 1)
    for column in range(1, int(y_size.max(initial=0)) + 1):
        # The band moves down one row; the row that enters counts as a rise.
        rise = (rise >> one) | (one << top)
        fall >>= one
        match = np.zeros(n, np.uint64)
        for b in range(band):
            row = column - most + b
            if 1 <= row <= rows:
                match |= (x[row - 1] == y[column - 1]).astype(np.uint64) << np.uint64(b)
        diagonal = ((((match & rise) + rise) ^ rise) | match | fall) & full
        up, down = fall | ~(diagonal | rise), diagonal & rise
        # Against the row above in the column before, the lowest row keeps or grows by one.
        last += ((diagonal >> top) & one) == 0
        up, down = (up << one) | one, down << one
        rise, fall = (down | ~(diagonal | up)) & full, up & diagonal & full
        # Neighbouring rows differ by one, so no row of the band is within reach any more.
        if column % 8 == 0 and ((last > 3 * most) | (y_size < column)).all():
            break
        ends = np.flatnonzero(y_size == column)
        if len(ends):
            # From the band's lowest row up to the row where x ends.
            above = column + most - x_size[ends]
            r, f, d = rise[ends], fall[ends], last[ends].copy()
            for b in range(band - 1, 0, -1):
                step = (band - 1 - b) < above
                bit = np.uint64(b)
                d -= step * (((r >> bit) & one).astype(np.int64) - ((f >> bit) & one).astype(np.int64))
            result[ends] = d
    return result
