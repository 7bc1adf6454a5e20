"""Language-model scores from a log-frequency Bloom filter.

Counts of words and word pairs over the whole training text are quantised on a
logarithmic scale.  One Bloom filter holds them: an entry with level L is
inserted once for each level from 1 to L, so its count is read back by probing
level after level until a probe fails.  Probabilities are smoothed from these
counts.

The filter is built in segments, each from the counts of its own keys, and its
size follows the number of entries.  One that cannot exceed ``MAX_BROADCAST_BYTES`` is
broadcast to the workers, which spares small inputs two shuffles.  Any other stays
divided: each block of texts sends its distinct keys with their counts to the segments
once.  A segment is filled from the counts, looks the same keys up, and sends the levels
back to the block.  So what is shuffled stays in proportion to the texts.  Keys travel as
the gaps between them, in about three and a half bytes with their counts.  Both ways give
the same scores.  Within a segment 32 bits tell keys apart, which mixes up far fewer of
them than the filter itself does.

The pair model mixes pair and word probabilities.  No single mixing weight suits
both copied and new text, so every stretch of ``STRETCH`` tokens averages over
several, which is itself a probability.

The plain add-0.1 word score beside it is exact.  The most frequent words are
broadcast with their counts, a bounded number; the other words of each document
are joined to the count table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext

from encore.llm.text import LOWER, blocks, hashes, mix, utf8, words
from encore.session import stable, work_dir

MAX_BROADCAST_BYTES = 1 << 26
MAX_FREQUENT = 1 << 20  # words broadcast with exact counts
BITS_PER_ENTRY = 10
STRETCH = 64
PAIR_WEIGHTS = (0.0, 0.1, 0.4, 0.9)

_SEGMENTS = 1024  # least number of parts of the filter, built one by one
_SHARES = 128  # least number of groups of segments to which a divided filter's keys are sent
_SEGMENT_BYTES = 1 << 25  # text for each segment
_BLOCK_BYTES = 1 << 22  # text whose repeated keys are put together before a shuffle
_PROBES = 4
_WORD_STEPS, _PAIR_STEPS = 4, 1  # levels per doubling of a count
_LOW = np.uint64(0xFFFFFFFF)
_END = mix(np.array([1], np.uint64))[0]  # the token after each text, also the context of its first word


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all tokens (the words of each text and its end), and where each text's tokens begin."""
    data = LOWER[data]
    starts, ends, first = words(data, offsets)
    keys = np.full(len(starts) + len(offsets) - 1, _END, dtype=np.uint64)
    keys[np.arange(len(starts)) + np.repeat(np.arange(len(offsets) - 1), np.diff(first))] = hashes(data, starts, ends)
    return keys, first + np.arange(len(first))


def _pairs(keys: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Key of each token with the one before it."""
    before = np.roll(keys, 1)
    before[first[:-1]] = _END
    return mix(before * np.uint64(0xC2B2AE3D27D4EB4F) + keys)


def word_counts(texts: DataFrame) -> DataFrame:
    """``key, n``: every distinct word of the string column ``text``, and the end of a text."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, offsets in blocks(batches, "text", _BLOCK_BYTES):
            key, n = np.unique(_tokens(data, offsets)[0], return_counts=True)
            yield pa.record_batch([pa.array(key.view(np.int64)), pa.array(n)], ["key", "n"])

    return texts.mapInArrow(count, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))


def _segment(keys: np.ndarray, segments: int) -> np.ndarray:
    """The segment of each key, by its highest bits; ``segments`` is a power of two."""
    return (keys >> np.uint64(1) >> np.uint64(64 - segments.bit_length())).astype(np.int64)


def _by_segment(keys: np.ndarray, segments: int, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """The segments of ordered keys, then for each segment the low halves of its keys, and their values, as bytes."""
    used, begins = np.unique(_segment(keys, segments), return_index=True)
    return used, *([part.tobytes() for part in np.split(v, begins[1:])] for v in (keys.astype(np.uint32), *values))


def counted(keys: np.ndarray, n: np.ndarray, word: bool, segments: int) -> pa.RecordBatch:
    """Counts of ordered keys as one row for each segment."""
    used, short, counts = _by_segment(keys, segments, n.astype(np.int32))
    return pa.record_batch([pa.array(used, pa.int32()), pa.array(np.full(len(used), word)), pa.array(short, pa.binary()),
                            pa.array(counts, pa.binary())], ["segment", "word", "keys", "n"])


def ngram_counts(texts: DataFrame, segments: int) -> DataFrame:
    """Counts of all words and word pairs in each block of texts, dealt by segment; see :func:`counted`."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, offsets in blocks(batches, "text", _BLOCK_BYTES):
            keys, first = _tokens(data, offsets)
            yield counted(*np.unique(keys, return_counts=True), True, segments)
            yield counted(*np.unique(_pairs(keys, first), return_counts=True), False, segments)

    return texts.mapInArrow(count, "segment int, word boolean, keys binary, n binary")


def _estimates(steps: int, levels: int = 300) -> np.ndarray:
    """The count that each level stands for; level 0 is an absent entry."""
    low = np.ceil(2 ** (np.arange(levels) / steps) - 1e-9)
    return np.concatenate([[0.0], (low + np.maximum(np.append(low[1:], low[-1]) - 1, low)) / 2])


class CountFilter:
    """Quantised counts behind Bloom-filter probes.  A count may rarely read too high, never too low.

    ``parts`` holds the bits of each segment that has entries.
    """

    words, pairs = _estimates(_WORD_STEPS), _estimates(_PAIR_STEPS)

    def __init__(self, parts: dict[int, bytes], segments: int = 1):
        bits = [np.frombuffer(parts.get(i, b"\0"), np.uint8) for i in range(segments)]
        self.sizes = np.array([8 * len(b) for b in bits], np.uint64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bits, self.segments = np.concatenate(bits), segments

    @staticmethod
    def places(keys: np.ndarray, level: int, size: np.ndarray | np.uint64) -> Iterator[np.ndarray]:
        """The places, one after another, at which entries with this level have their bits."""
        code = mix((keys & _LOW) + np.uint64(0x9FB21C651E98DF25 * level % 2**64))
        step = code >> np.uint64(32) | np.uint64(1)
        for i in range(_PROBES):
            yield ((code + np.uint64(i) * step) & _LOW) * size >> np.uint64(32)

    def level(self, keys: np.ndarray) -> np.ndarray:
        """Probe level after level; an entry drops out at its first missing bit."""
        levels, at, level = np.zeros(len(keys), np.uint8), np.arange(len(keys)), 0
        segment = _segment(keys, self.segments)
        while len(at) and level < len(self.words) - 1 and level < 255:
            size, start, there = self.sizes[segment[at]], self.starts[segment[at]], np.ones(len(at), bool)
            for place in self.places(keys[at], level + 1, size):
                place += start
                there &= (self.bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
            level += 1
            at = at[there]
            levels[at] = level
        return levels


def _filter_bits(rows: pa.Table) -> bytes:
    """The bits of one segment, from all its counts; none if nothing was counted."""
    found, levels = [], []
    word = rows.column("word").to_numpy()
    for chosen, steps in ((word, _WORD_STEPS), (~word, _PAIR_STEPS)):
        part = rows.filter(pa.array(chosen))
        keys, n = (np.frombuffer(b"".join(part.column(c).to_pylist()), t) for c, t in (("keys", np.uint32), ("n", np.int32)))
        keys, n = keys[n > 0], n[n > 0]
        keys, which = np.unique(keys, return_inverse=True)
        found.append(keys.astype(np.uint64))
        levels.append((steps * np.log2(np.bincount(which, n, len(keys))) + 1e-9).astype(np.int64) + 1)
    keys, levels = np.concatenate(found), np.concatenate(levels)
    marks = np.zeros(-(-int(levels.sum()) * BITS_PER_ENTRY // 64) * 64, dtype=bool)
    for level in range(1, int(levels.max(initial=0)) + 1):
        for place in CountFilter.places(keys[levels >= level], level, np.uint64(len(marks))):
            marks[place] = True
    return np.packbits(marks, bitorder="little").tobytes()


def filter_segments(counts: DataFrame) -> DataFrame:
    """``segment, bits`` of the filter that holds all given counts, see :func:`ngram_counts`."""
    def segment_bits(rows: pa.Table) -> pa.Table:
        return pa.table({"segment": rows.column("segment")[:1], "bits": [_filter_bits(rows)]})

    return counts.groupBy("segment").applyInArrow(segment_bits, "segment int, bits binary")


def gathered(built: DataFrame, segments: int) -> CountFilter:
    """All segments as one filter."""
    found = built.toArrow()
    return CountFilter(dict(zip(found.column("segment").to_pylist(), found.column("bits").to_pylist())), segments)


def _frequent_words(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Keys and exact counts of the most frequent words, at most ``MAX_FREQUENT``, ordered by key."""
    power = F.floor(F.log2("n") + 1e-9).cast("int")
    rows = counts.groupBy(power.alias("power")).agg(F.count(F.lit(1)).alias("rows")).collect()
    least = 0
    while sum(r.rows for r in rows if r.power >= least) > MAX_FREQUENT:
        least += 1
    found = counts.where(F.col("n") >= 2 ** least).select("key", "n").toArrow()
    keys = found.column("key").to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return keys[order], found.column("n").to_numpy()[order]


def _model_score(words: np.ndarray, pairs: np.ndarray, first: np.ndarray, total: float) -> np.ndarray:
    """log10 probability of each text by the filter's levels for its tokens and their pairs."""
    count = CountFilter.words[words]
    single = (count + 0.1) / total
    context = np.roll(count, 1)
    context[first[:-1]] = count[-1:]  # the last token is an end, the context of first words
    paired = np.minimum(CountFilter.pairs[pairs], np.minimum(count, context))
    paired = np.where(context > 0, paired / np.maximum(context, 1), single)
    sizes = np.diff(first)
    stretches = -(-sizes // STRETCH)
    owner = np.repeat(np.arange(len(sizes)), stretches)
    begins = first[owner] + STRETCH * (np.arange(len(owner)) - np.repeat(np.cumsum(stretches) - stretches, stretches))
    logs = [np.add.reduceat(np.log(w * paired + (1 - w) * single), begins) for w in PAIR_WEIGHTS]
    mixed = np.logaddexp.reduce(logs, axis=0) - np.log(len(PAIR_WEIGHTS))
    return np.bincount(owner, mixed, minlength=len(sizes)) / np.log(10)


def dealt(words: np.ndarray, pairs: np.ndarray, segments: int, shares: int) -> tuple[np.ndarray, ...]:
    """Deal the words and pairs of a block out to shares, which are groups of neighbouring segments.

    Returns the order in which the keys are sent, the place of each within its share (whether it is a
    pair, its segment and its low half), the shares in use and where each begins.
    """
    keys, inside = np.concatenate([words, pairs]), segments // shares
    share, part = np.divmod(_segment(keys, segments), inside)
    part[len(words):] += inside
    places = (share << 40 | part << 32).view(np.uint64) | keys & _LOW
    order = np.argsort(places)
    places = places[order]
    used, begins = np.unique(places >> np.uint64(40), return_index=True)
    return order, places & np.uint64((1 << 40) - 1), used.astype(np.int32), begins


def packed_counts(places: np.ndarray, n: np.ndarray, begins: np.ndarray) -> tuple[list[bytes], list[bytes]]:
    """Places and counts of each share, as gaps: their three low bytes as they are, all other bytes compressed."""
    gaps = np.diff(places, prepend=np.uint64(0))
    gaps[begins] = places[begins]
    columns = np.concatenate([gaps.view(np.uint8).reshape(-1, 8).T[:5], n.astype(np.int32).view(np.uint8).reshape(-1, 4).T])
    parts = np.split(columns, begins[1:], axis=1)
    return [part[:3].tobytes() for part in parts], [pa.compress(part[3:].tobytes(), "zstd", asbytes=True) for part in parts]


def unpacked_counts(low: bytes, high: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The places and counts of one share, see :func:`packed_counts`."""
    columns = np.frombuffer(low + pa.decompress(high, 2 * len(low), "zstd", asbytes=True), np.uint8).reshape(9, -1)
    gaps = np.zeros((columns.shape[1], 8), np.uint8)
    gaps[:, :5] = columns[:5].T
    return np.cumsum(gaps.view(np.uint64)[:, 0]), np.ascontiguousarray(columns[5:].T).view(np.int32)[:, 0]


def _share_levels(places: np.ndarray, n: np.ndarray, inside: int) -> np.ndarray:
    """Fill each of a share's ``inside`` segments from the counts, and look the same keys up."""
    part, keys, levels = (places >> np.uint64(32)).astype(np.uint8), places.astype(np.uint32), np.zeros(len(places), np.uint8)
    for segment in range(inside):
        at = [np.flatnonzero(part == segment), np.flatnonzero(part == segment + inside)]
        bits = _filter_bits(pa.table({"word": [True, False], "keys": [keys[i].tobytes() for i in at],
                                      "n": [n[i].tobytes() for i in at]}))
        if bits:
            at = np.concatenate(at)
            levels[at] = CountFilter({0: bits}).level(keys[at].astype(np.uint64))
    return levels


def _score_by_segments(texts: DataFrame, scored, segments: int, shares: int, schema: str) -> DataFrame:
    """Score texts where the filter is too large for one worker.

    The texts are shuffled once, compressed in blocks.  Both the keys sent to the segments and
    the scores are made from that one shuffle, so the keys of a block are the same each time.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, options = TaskContext.get().partitionId() << 32, pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 6))
        for rows, _, _ in blocks(batches, "text", _BLOCK_BYTES):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, rows.schema, options=options) as stream:
                stream.write_batch(rows)
            yield pa.record_batch([pa.array([block]), pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["block", "data"])
            block += 1

    def unpack(packed: pa.Table) -> pa.RecordBatch:
        return pa.ipc.open_stream(packed.column("data")[0].as_buffer()).read_next_batch()

    def send(packed: pa.Table) -> pa.Table:
        rows = unpack(packed)
        keys, first = _tokens(*utf8(rows.column("text")))
        train = np.repeat(rows.column("train").to_numpy(zero_copy_only=False), np.diff(first))
        words, which = np.unique(keys, return_inverse=True)
        pairs, which_pair = np.unique(_pairs(keys, first), return_inverse=True)
        n = np.concatenate([np.bincount(which, train, len(words)), np.bincount(which_pair, train, len(pairs))])
        order, places, used, begins = dealt(words, pairs, segments, shares)
        low, high = packed_counts(places, n[order], begins)
        block = np.full(len(used), packed.column("block")[0].as_py())
        return pa.table({"block": block, "share": used, "low": pa.array(low, pa.binary()), "high": pa.array(high, pa.binary())})

    def look_up(rows: pa.Table) -> pa.Table:
        places, n = zip(*map(unpacked_counts, rows.column("low").to_pylist(), rows.column("high").to_pylist()))
        levels = _share_levels(np.concatenate(places), np.concatenate(n), segments // shares)
        parts = np.split(levels, np.cumsum([len(p) for p in places])[:-1])
        return rows.select(["block", "share"]).append_column(
            "levels", pa.array([pa.compress(part.tobytes(), "zstd", asbytes=True) for part in parts], pa.binary()))

    def finish(packed: pa.Table, found: pa.Table) -> pa.Table:
        def level(words: np.ndarray, pairs: np.ndarray) -> np.ndarray:
            order, _, _, begins = dealt(words, pairs, segments, shares)
            parts, sizes = found.sort_by("share").column("levels").to_pylist(), np.diff(begins, append=len(order)).tolist()
            found_levels = b"".join(pa.decompress(part, size, "zstd", asbytes=True) for part, size in zip(parts, sizes))
            levels = np.empty(len(order), np.uint8)
            levels[order] = np.frombuffer(found_levels, np.uint8)
            return levels

        rows = unpack(packed)
        return pa.Table.from_batches([scored(rows, *utf8(rows.column("text")), level)])

    packed = texts.mapInArrow(pack, "block bigint, data binary").groupBy("block")
    levels = (packed.applyInArrow(send, "block bigint, share int, low binary, high binary")
              .groupBy("share").applyInArrow(look_up, "block bigint, share int, levels binary"))
    return packed.cogroup(levels.groupBy("block")).applyInArrow(finish, schema)


def language_model_scores(docs: DataFrame, train: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text; the model learns from the rows where ``train`` holds.

    Returns ``id_col, n_tokens, n_known, train_tokens, base_score, score``.  Tokens
    are words between ASCII white space, A-Z lower-cased, and one end per text,
    so a null or empty text has one token.  ``base_score`` is the exact log10
    probability by word counts with 0.1 added; ``score`` is the pair model's.
    Repeated rows come back repeated.  Without training rows every token has
    probability 1.  Other columns play no part.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"),
                         F.coalesce(train, F.lit(False)).alias("train"))
    path, train = work_dir(spark, "language_model"), source.where("train").select("text")
    word_counts(train).write.parquet(f"{path}/words")  # as Parquet, a fraction of a checkpoint's size
    counts = spark.read.parquet(f"{path}/words")
    levels = F.floor(_WORD_STEPS * F.log2("n") + 1e-9) + 1
    sums = counts.agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("v"), F.sum(levels).alias("levels")).first()
    trained = sums["n"] or 0
    total = trained + 0.1 * (sums["v"] + 1)
    # The most that the filter can take: a pair has no more levels than occurrences.
    whole = (trained + (sums["levels"] or 0)) * BITS_PER_ENTRY / 8 <= MAX_BROADCAST_BYTES
    model = gathered(filter_segments(ngram_counts(train, _SEGMENTS)), _SEGMENTS) if whole else None
    shared = spark.sparkContext.broadcast((model, *_frequent_words(counts)))

    def scored(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray, level) -> pa.RecordBatch:
        """Describe and score each text; ``level`` gives the filter's levels of distinct words, then pairs."""
        _, frequent, frequent_counts = shared.value
        keys, first = _tokens(data, offsets)
        distinct, which = np.unique(keys, return_inverse=True)
        pairs, which_pair = np.unique(_pairs(keys, first), return_inverse=True)
        levels = level(distinct, pairs)
        at = np.minimum(np.searchsorted(frequent, distinct), max(len(frequent) - 1, 0))
        known = frequent[at] == distinct if len(frequent) else np.zeros(len(distinct), bool)
        logs = np.zeros(len(distinct))
        logs[known] = np.log10((frequent_counts[at[known]] + 0.1) / total)
        known, logs = known[which], logs[which]
        rare = np.concatenate([[0], np.cumsum(~known)])[first]
        return pa.record_batch(
            [rows.column("id"), pa.array(np.diff(first)), pa.array(np.add.reduceat(known, first[:-1], dtype=np.int64)),
             pa.array(np.add.reduceat(logs, first[:-1])),
             pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(keys[~known].view(np.int64))),
             pa.array(_model_score(levels[which], levels[len(distinct):][which_pair], first, total))],
            ["id", "n_tokens", "known", "base", "rare", "score"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            yield scored(*block, lambda *keys: shared.value[0].level(np.concatenate(keys)))

    kind = source.schema["id"].dataType.simpleString()
    schema = f"id {kind}, n_tokens bigint, known bigint, base double, rare array<bigint>, score double"
    if whole:
        result = stable(source.select("id", "text").mapInArrow(score, schema))
    else:
        size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        shares = max(_SHARES, 1 << (size // _SEGMENT_BYTES).bit_length())
        result = stable(_score_by_segments(source, scored, max(_SEGMENTS, shares), shares, schema))
    result = result.withColumn("row", F.monotonically_increasing_id())
    n = F.coalesce("n", F.lit(0))
    rest = (result.select("row", F.explode("rare").alias("key"))
            .join(counts, "key", "left").groupBy("row")
            .agg(F.count("n").alias("more_known"), F.sum(F.log10((n + 0.1) / F.lit(total))).alias("more")))
    return (result.drop("rare").join(rest, "row", "left")
            .select(F.col("id").alias(id_col), "n_tokens",
                    (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
                    F.lit(trained).cast("bigint").alias("train_tokens"),
                    (F.col("base") + F.coalesce("more", F.lit(0.0))).alias("base_score"), "score"))
