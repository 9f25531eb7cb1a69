"""Passages that repeat across documents, found with compact windows of min-hashes.

Under one hash function, the least shingle of a long stretch is the least of
many stretches around it.  A Cartesian tree over the hashed shingles groups
all of them: each node is one compact window.  Documents with a common run of
words therefore have windows with the same signature, under every function.

Windows whose signature occurs in one document only are dropped.  Where the
remaining windows of all functions overlap, a document may repeat another; in
those stretches alone every run of ``RUN`` words is compared exactly.

A passage of 50 or more words that is similar by 0.8 or more in five-word
shingles to an earlier one shares at least ``RUN`` words in a row with it: an
edit spoils up to five shingles, so there are too few edits to break all runs.
The runs are seeds: from each stretch of them, the words to both sides are
compared with those of the earlier document, and the passage goes on over
edits as long as it stays similar to its counterpart there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gazetteer.llm.words import SHINGLE, mixed, shingle_ids, word_ids, word_spans
from gazetteer.sources.tables import new_output_folder, read_table, write_once

RUN = 25
SPAN = RUN - SHINGLE + 1  # shingles in a run
FUNCTIONS = 2
AROUND = 64  # words compared beside a stretch; a similar text further on has a run of its own
REACH = 16  # longest edit in words, on either side


def compact_windows(values: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, place of the minimum and end of the Cartesian tree's nodes that span ``least`` values or more.

    A node's value is the least of every stretch in its span, so these nodes
    are the minima of all stretches of just that length.  Each span is given
    as far as such stretches reach.
    """
    if len(values) < least:
        return (np.zeros(0, np.int64),) * 3
    low, width = values, 1
    while width < least:
        step = min(width, least - width)
        low, width = np.minimum(low[:-step], low[step:]), width + step
    # The place of the minimum changes where it is left behind or a lesser value comes in.
    first = np.append(0, np.flatnonzero((low[1:] != low[:-1]) | (values[: len(low) - 1] == low[:-1])) + 1)
    last = np.append(first[1:], len(low)) - 1
    at = first + least - 1
    search = np.append(True, low[first[1:]] >= low[first[1:] - 1])
    at[search] = first[search] + values[first[search][:, None] + np.arange(least)].argmin(1)
    return first, at, last + least


def _hashed(shingles: np.ndarray, function: int) -> np.ndarray:
    return mixed(shingles + np.uint64(0x9E3779B97F4A7C15 * function % 2**64))


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """doc_id, signature and window (function, first and end shingle in one number) of each compact window."""
    for batch in batches:
        ids, signatures, windows = [], [], []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            shingles = shingle_ids(word_ids(text.as_py()))
            for function in range(FUNCTIONS):
                values = _hashed(shingles, function + 1)
                start, low, end = compact_windows(values, SPAN)
                ids.append(np.full(len(low), doc_id))
                signatures.append(values[low].view(np.int64))
                windows.append((function << 60) + (start << 30) + end)
        columns = [pa.array(np.concatenate(c) if c else [], pa.int64()) for c in (ids, signatures, windows)]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "signature", "window"])


def _structs(lists: pa.ListArray) -> Iterator[list[np.ndarray]]:
    """For each list of structs, one array for each of their fields."""
    fields = [f.to_numpy(zero_copy_only=False) for f in lists.flatten().flatten()]
    end = 0
    for length in lists.value_lengths().to_pylist():
        end += length
        yield [f[end - length : end] for f in fields]


RUNS = "doc_id long, text_hash long, place array<int>, run array<long>"


def _run_ids(shingles: np.ndarray, place: np.ndarray) -> np.ndarray:
    """A hash for the run of words at each place; shingles five words apart spell it out."""
    run = np.zeros(len(place), np.uint64)
    for k in range(0, SPAN + SHINGLE - 1, SHINGLE):
        run = run * np.uint64(0xC2B2AE3D27D4EB4F) + shingles[place + min(k, SPAN - 1)]
    return mixed(run).view(np.int64)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each text the runs of words inside the overlap of all functions' windows: first word and hash."""
    kinds = [pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int64())]
    for batch in batches:
        found = []
        keys = zip(batch.column("doc_id").to_pylist(), batch.column("text_hash").to_pylist())
        for key, text, (window,) in zip(keys, batch.column("text"), _structs(batch.column("windows"))):
            shingles = shingle_ids(word_ids(text.as_py()))
            function, start, end = window >> 60, window >> 30 & 2**30 - 1, window & 2**30 - 1
            fits = end <= len(shingles)  # another text of the same doc_id may be longer
            covered = np.zeros((FUNCTIONS, len(shingles) + 1), np.int32)
            np.add.at(covered, (function[fits], start[fits]), 1)
            np.add.at(covered, (function[fits], end[fits]), -1)
            inside = np.append(0, np.cumsum((np.cumsum(covered, 1)[:, :-1] > 0).all(0)))
            place = np.flatnonzero(inside[SPAN:] - inside[:-SPAN] == SPAN)
            if len(place):
                found.append((*key, place.astype(np.int32), _run_ids(shingles, place)))
        columns = [pa.array(c, k) for c, k in zip(zip(*found) if found else [()] * 4, kinds)]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "place", "run"])


STRETCHES = "doc_id long, text_hash long, earlier long, head int, tail int, head_run long, tail_run long"


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches of repeated runs without a gap that one earlier document holds, by their first and last run."""
    names = [c.split()[0] for c in STRETCHES.split(", ")]
    kinds = [pa.int32() if c.endswith("int") else pa.int64() for c in STRETCHES.split(", ")]
    for batch in batches:
        rows = []
        keys = zip(batch.column("doc_id").to_pylist(), batch.column("text_hash").to_pylist())
        for key, place, run, (known, source) in zip(keys, batch.column("place"), batch.column("run"), _structs(batch.column("repeated"))):
            place, run, order = place.values.to_numpy(), run.values.to_numpy(), np.argsort(known)
            at = order[np.minimum(np.searchsorted(known, run, sorter=order), len(known) - 1)]
            again = known[at] == run
            place, run, source = place[again], run[again], source[at[again]]
            turns = np.flatnonzero((np.diff(place) != 1) | (np.diff(source) != 0)) + 1
            for head, tail in zip([0, *turns], [*(turns - 1), len(place) - 1] if len(place) else []):
                rows.append((*key, source[head], place[head], place[tail], run[head], run[tail]))
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * 7, kinds)], names)


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words before (nearest first) and after each wanted run of a text."""
    for batch in batches:
        found = []
        for earlier, text, runs in zip(batch.column("earlier").to_pylist(), batch.column("text"), batch.column("runs")):
            words = word_ids(text.as_py())
            if len(words) >= RUN:
                own, places = np.unique(_run_ids(shingle_ids(words), np.arange(len(words) - RUN + 1)), return_index=True)
                _, at, _ = np.intersect1d(own, runs.values.to_numpy(), return_indices=True)
                for run, place in zip(own[at], places[at]):
                    before, after = words[max(place - AROUND, 0) : place][::-1], words[place + RUN : place + RUN + AROUND]
                    found.append((earlier, run, before.view(np.int64), after.view(np.int64)))
        kinds = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found) if found else [()] * 4, kinds)], ["earlier", "run", "before", "after"])


def shared_blocks(own: np.ndarray, other: np.ndarray) -> list[tuple[int, int, int]]:
    """Blocks of equal words from the start on, each as the words skipped in ``own`` and in ``other`` before it, and its length.

    The first block skips none and may be empty; the others have a shingle or more.
    """
    ours, theirs, blocks, i, j, skipped = shingle_ids(own), shingle_ids(other), [], 0, 0, (0, 0)
    while True:
        n = min(len(own) - i, len(other) - j)
        differs = np.flatnonzero(own[i : i + n] != other[j : j + n])
        length = int(differs[0]) if len(differs) else n
        blocks.append((*skipped, length))
        i, j = i + length, j + length
        met = np.argwhere(np.equal.outer(ours[i : i + REACH + 1], theirs[j : j + REACH + 1]))
        if not len(met) or min(len(own) - i, len(other) - j) < SHINGLE:
            return blocks
        skipped = tuple(met[met.sum(1).argmin()].tolist())
        i, j = i + skipped[0], j + skipped[1]


def alike(lengths: list[int], gaps: list[tuple[int, int]], least: int, similarity: float) -> bool:
    """Whether shared blocks of these lengths, with these gaps between them, make similar passages.

    Each gap must also be similar together with the ``least`` words to its sides, however long the passage is.
    """

    def near(blocks: list[int], between: list[tuple[int, int]]) -> bool:
        shared = sum(n - SHINGLE + 1 for n in blocks)
        both = sum(2 * n for n in blocks) + sum(map(sum, between)) - 2 * (SHINGLE - 1)
        return shared >= similarity * (both - shared)

    sides = ((min(sum(lengths[: k + 1]), least), min(sum(lengths[k + 1 :]), least)) for k in range(len(gaps)))
    return near(lengths, gaps) and all(near(list(side), [gap]) for side, gap in zip(sides, gaps))


def extended(left: list[tuple[int, int, int]], known: int, right: list[tuple[int, int, int]], least: int, similarity: float) -> tuple[int, int]:
    """How many words to the left and right of ``known`` shared ones belong to the longest similar passage."""
    known += left[0][2] + right[0][2]
    best = (left[0][2], right[0][2])
    for a in range(1, len(left) + 1):
        for b in range(1, len(right) + 1):
            words = tuple(sum(skipped + n for skipped, _, n in side) for side in (left[:a], right[:b]))
            lengths = [n for *_, n in left[a - 1 : 0 : -1]] + [known] + [n for *_, n in right[1:b]]
            gaps = [(x, y) for x, y, _ in left[a - 1 : 0 : -1] + right[1:b]]
            if sum(words) > sum(best) and alike(lengths, gaps, least, similarity):
                best = words
    return best


def _discard(spark: SparkSession, folder: str) -> None:
    """Delete a folder that this run has written itself."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def _spans(least: int, similarity: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turns the stretches of each text into its passages."""
    names = ["doc_id", "first_word", "n_words", "start", "end", "earlier", "text_hash"]
    kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.int64()]

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text_hash, text, stretches in zip(*(batch.column(k) for k in ("doc_id", "text_hash", "text", "stretches"))):
                words, found = word_ids(text.as_py()), []
                for s in stretches.as_py():
                    head, tail = s["head"], s["tail"] + RUN
                    before, after = (np.array(s[k] or [], np.int64).view(np.uint64) for k in ("before", "after"))
                    left = shared_blocks(words[max(head - AROUND, 0) : head][::-1], before)
                    right = shared_blocks(words[tail : tail + AROUND], after)
                    more = extended(left, tail - head, right, least, similarity)
                    if tail + more[1] - head + more[0] >= least:
                        found.append((head - more[0], -tail - more[1], s["earlier"]))
                # Those within another are left out; what overlaps may come from different documents.
                passages: list[tuple[int, int, set[int]]] = []
                for a, b, earlier in sorted(found):
                    if passages and (a, -b) == passages[-1][:2]:
                        passages[-1][2].add(earlier)
                    elif not passages or -b > passages[-1][1]:
                        passages.append((a, -b, {earlier}))
                if passages:
                    start, end = word_places(text.as_py())
                    rows += [(doc_id.as_py(), a, b - a, start[a], end[b - 1], sorted(earlier), text_hash.as_py()) for a, b, earlier in passages]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * 7, kinds)], names)

    return spans


def repeated_passages(docs: DataFrame, least: int = 50, similarity: float = 0.8) -> DataFrame:
    """Passages of ``least`` or more words that documents with a lower doc_id hold already, equal or similar.

    One row per passage: doc_id, first_word, n_words, start and end (code
    points in the text), earlier, the doc_ids that hold it, and text_hash,
    which tells apart different texts that share a doc_id.  Passages from
    different documents may overlap.  Each run of words is compared with the
    first document that has it: a passage with edits is missed where another
    document holds all its unbroken runs without the rest.
    The first document of a passage keeps it and has no row, and repeats
    within one doc_id do not count.  Null texts have no passages; rows
    without a doc_id are left out.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null and text is not null")
    windows_at, shared_at, runs_at = (new_output_folder(spark, k) for k in ("windows", "shared-windows", "runs"))
    # What repeats is written before it is joined: Spark splits a key that many copies share only between plain tables.

    windows = write_once(texts.mapInArrow(_windows, "doc_id long, signature long, window long"), windows_at)
    met = windows.groupBy("signature").agg(F.min("doc_id").alias("one"), F.max("doc_id").alias("other")).where("one < other")
    met = write_once(met.select("signature"), new_output_folder(spark, "shared-signatures"))
    shared = write_once(windows.join(met.hint("merge"), "signature", "left_semi").select("doc_id", "window"), shared_at)
    _discard(spark, windows_at)

    by_doc = shared.groupBy("doc_id").agg(F.collect_list(F.struct("window")).alias("windows"))
    candidates = texts.withColumn("text_hash", F.xxhash64("text")).join(by_doc, "doc_id")
    runs = write_once(candidates.mapInArrow(_runs, RUNS), runs_at)
    _discard(spark, shared_at)

    each = runs.select("doc_id", F.explode("run").alias("run"))
    first = each.groupBy("run").agg(F.min("doc_id").alias("earlier"), F.max("doc_id").alias("last")).where("earlier < last").select("run", "earlier")
    first = write_once(first, new_output_folder(spark, "first-runs"))
    again = write_once(each.join(first.hint("merge"), "run").where("earlier < doc_id"), new_output_folder(spark, "repeated-runs"))
    found = runs.join(again.groupBy("doc_id").agg(F.collect_list(F.struct("run", "earlier")).alias("repeated")), "doc_id")
    stretches = write_once(found.mapInArrow(_stretches, STRETCHES), new_output_folder(spark, "stretches"))

    wanted = stretches.select("earlier", F.explode(F.array("head_run", "tail_run")).alias("run")).groupBy("earlier").agg(F.collect_set("run").alias("runs"))
    sources = texts.withColumnRenamed("doc_id", "earlier").join(wanted, "earlier")
    beside = sources.mapInArrow(_surroundings, "earlier long, run long, before array<long>, after array<long>")
    beside = write_once(beside, new_output_folder(spark, "surroundings")).dropDuplicates(["earlier", "run"])
    seeds = stretches.join(beside.select("earlier", F.col("run").alias("head_run"), "before"), ["earlier", "head_run"], "left")
    seeds = seeds.join(beside.select("earlier", F.col("run").alias("tail_run"), "after"), ["earlier", "tail_run"], "left")
    seeds = seeds.groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("earlier", "head", "tail", "before", "after")).alias("stretches"))
    schema = "doc_id long, first_word int, n_words int, start long, end long, earlier array<long>, text_hash long"
    return texts.withColumn("text_hash", F.xxhash64("text")).join(seeds, ["doc_id", "text_hash"]).mapInArrow(_spans(least, similarity), schema)


def word_places(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word in the original text, even if lower-casing changes its length."""
    lowered = text.lower()
    _, start, end = word_spans(lowered)
    if len(lowered) == len(text):
        return start, end
    origin = np.repeat(np.arange(len(text), dtype=np.int32), [len(c.lower()) for c in text])
    return origin[start], origin[end - 1] + 1


def cut_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` without those passages; other text, and all other columns but n_chars, stay as they are."""
    spans = passages.groupBy(F.col("doc_id").alias("_of"), F.col("text_hash").alias("_hash")).agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("_cut"))
    pieces = F.concat(
        F.transform("_cut", lambda s, i: F.struct(F.when(i == 0, F.lit(0)).otherwise(F.get("_cut", i - 1)["end"]).alias("a"), s["start"].alias("b"))),
        F.array(F.struct(F.element_at("_cut", -1)["end"].alias("a"), F.char_length("text").cast("long").alias("b"))),
    )
    text = F.array_join(F.transform(pieces, lambda p: F.substring("text", (p["a"] + 1).cast("int"), (p["b"] - p["a"]).cast("int"))), "")
    cut = docs.join(spans, (docs.doc_id == spans["_of"]) & (F.xxhash64(docs.text) == spans["_hash"]), "left").withColumn("text", F.when(F.col("_cut").isNull(), F.col("text")).otherwise(text))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col("_cut").isNull(), F.col("n_chars")).otherwise(F.char_length("text")))
    return cut.select(*docs.columns)


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage of 50 or more words that an earlier document holds already."""
    return repeated_passages(read_table(spark, folder, "documents"))
