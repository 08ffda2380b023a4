"""Pack tokenised documents into training sequences of a fixed length.

Documents keep their order and follow one another without gaps. Where the
stream is cut into sequences is chosen by dynamic programming: a sequence costs
the padding it needs plus a penalty for what its end interrupts (nothing at the
end of a document, little at the end of a sentence, more elsewhere). The best
earlier cut within reach is the minimum of a sliding window, kept in a monotone
queue, so planning takes one step per possible cut.

Each task packs the documents of its own partition, in stretches of bounded
size; nothing is shuffled.
"""

from __future__ import annotations

import functools
import json
import zlib
from collections import deque
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tabulon.llm.token_counts import tokenizer_file
from tabulon.sources.readers import table_file

TOKENIZER = "byte_bpe_50k.json"
SEQUENCE = 2048
END_OF_DOCUMENT = 1
# Penalties in tokens of padding for a cut at a sentence's end and within a sentence.
SENTENCE_CUT, INNER_CUT = 1, 6
# Within sentences a cut is possible at every so many tokens.
INNER_STEP = 16
# Tokens that are planned at once.
STRETCH = 1 << 20
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary file.

    Printable bytes stand for themselves, the others for the letters from 256 on.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@functools.lru_cache(maxsize=2)
def byte_level_encoding(definition: str) -> tuple[Callable[[str], np.ndarray], np.ndarray]:
    """A function from text to ids for a byte-level BPE tokenizer file, and which ids end a sentence or line.

    Where a token's id is also its merge rank, a faster encoder does most of
    the work. It refuses very long runs of blanks; those texts, and other
    vocabularies, are left to the library that the file is made for.
    """
    content, letters = json.loads(definition), byte_letters()
    library = Tokenizer.from_str(definition)
    library.no_padding()
    library.no_truncation()
    vocabulary = content["model"]["vocab"]
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    ranks = {bytes(map(letters.__getitem__, t)): i for t, i in vocabulary.items() if t not in special}
    ends = np.zeros(max([*ranks.values(), *special.values()]) + 1, bool)
    ends[[i for token, i in ranks.items() if token.endswith((b".", b"!", b"?", b"\n"))]] = True
    merges = [m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"]]
    merged = [vocabulary["".join(m)] for m in merges]
    fast = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special) if merged == sorted(merged) else None

    def encode(text: str) -> np.ndarray:
        if fast:
            try:
                return fast.encode_to_numpy(text, allowed_special="all")
            except ValueError:
                pass
        return np.array(library.encode(text, add_special_tokens=False).ids, np.uint32)

    return encode, ends


def plan_cuts(places: np.ndarray, penalties: np.ndarray, size: int = SEQUENCE) -> list[int]:
    """Cheapest cuts of a stream into sequences of at most ``size`` tokens.

    ``places`` ascend from 0 to the end of the stream with gaps of at most
    ``size``; the result is the chosen places, both ends included. With f(j)
    the least cost up to place j, f(j) = size + penalty(j) - place(j) + the
    minimum of f(i) + place(i) over the places i within reach.
    """
    at, cost = places.tolist(), penalties.tolist()
    reach, back = [0] * len(at), [0] * len(at)
    queue = deque([0])
    for j in range(1, len(at)):
        low = at[j] - size
        while at[queue[0]] < low:
            queue.popleft()
        best = back[j] = queue[0]
        value = reach[j] = reach[best] + size + cost[j]
        while queue and reach[queue[-1]] >= value:
            queue.pop()
        queue.append(j)
    cuts = [len(at) - 1]
    while cuts[-1]:
        cuts.append(back[cuts[-1]])
    return [at[j] for j in reversed(cuts)]


def cut_stream(ids: np.ndarray, document_ends: np.ndarray, sentence_end: np.ndarray) -> list[int]:
    """Cuts of the token stream ``ids``, both ends included."""
    penalty = np.full(len(ids) + 1, -1, np.int64)
    penalty[::INNER_STEP] = INNER_CUT
    penalty[np.flatnonzero(sentence_end[ids]) + 1] = SENTENCE_CUT
    penalty[document_ends] = 0
    penalty[[0, -1]] = 0
    places = np.flatnonzero(penalty >= 0)
    return plan_cuts(places, penalty[places])


def halvings(length: int) -> list[int]:
    """``length`` as a sum of falling powers of two; such sequences need no padding."""
    return [1 << bit for bit in range(length.bit_length() - 1, -1, -1) if length >> bit & 1]


def pack_documents(docs: Iterator[tuple[int, np.ndarray]], sentence_end: np.ndarray, first_id: int = 0) -> Iterator[tuple]:
    """Pieces ``PIECES`` of sequences numbered from ``first_id``, for documents given as id arrays.

    The stream's last, short sequence is cut into powers of two.
    """
    held: list[tuple[int, int, int, np.ndarray]] = []  # doc_id, start, doc_tokens, ids from there
    sequence = first_id

    def emit(last: bool) -> Iterator[tuple]:
        nonlocal held, sequence
        ids = np.concatenate([h[3] for h in held])
        ends = np.cumsum([len(h[3]) for h in held])
        cuts = cut_stream(ids, ends, sentence_end)
        if last:
            tail = halvings(cuts[-1] - cuts[-2])
            cuts = [*cuts[:-1], *(cuts[-2] + np.cumsum(tail)).tolist()]
        else:
            cuts.pop()
        number, begin, rest = 0, 0, []
        for (doc_id, start, total, own), end in zip(held, ends.tolist()):
            at = begin
            while at < end and number < len(cuts) - 1:
                stop = min(end, cuts[number + 1])
                part = own[at - begin : stop - begin]
                yield doc_id, start + at - begin, stop - at, zlib.crc32(part.tobytes()), total, sequence + number, at - cuts[number]
                at = stop
                number += stop == cuts[number + 1]
            if at < end:
                rest.append((doc_id, start + at - begin, total, own[at - begin :]))
            begin = end
        sequence += len(cuts) - 1
        held = rest

    waiting = 0
    for doc_id, ids in docs:
        held.append((doc_id, 0, len(ids), ids))
        waiting += len(ids)
        if waiting >= STRETCH:
            yield from emit(False)
            waiting = sum(len(h[3]) for h in held)
    if held:
        yield from emit(True)


def pack(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Pack ``docs(doc_id, text)`` into sequences of at most 2048 tokens.

    A document is its text's ids (a byte-level BPE tokenizer file's, without
    added special tokens) and the end id 1; a missing or empty text is the end
    id alone. Output: one row per piece, as in ``PIECES``; ``offset`` is the
    piece's place in its sequence. Rows that repeat a ``doc_id``, or have none,
    are packed each. Sequence ids are unique but not consecutive across partitions.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, sentence_end = byte_level_encoding(definition)

        def documents() -> Iterator[tuple[int | None, np.ndarray]]:
            for batch in batches:
                for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                    yield doc_id.as_py(), np.append(encode(text.as_py() or ""), np.uint32(END_OF_DOCUMENT)).astype("<u4")

        names = [c.split()[0] for c in PIECES.split(", ")]
        pieces = pack_documents(documents(), sentence_end, TaskContext.get().partitionId() << 40)
        while rows := list(islice(pieces, 10_000)):
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*rows)], names)

    return docs.select("doc_id", "text").mapInArrow(packed, PIECES)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return pack(spark.read.parquet(table_file(data_dir, "documents")), tokenizer_file(TOKENIZER))
