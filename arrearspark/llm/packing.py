"""Pack tokenised documents into training sequences of near-equal length.

Long documents are cut into full sequences. What is left of each document is packed by
multiway Karmarkar-Karp differencing: partial partitions with opposing imbalances are
merged until one is left, and the number of sequences rises while one is over capacity.
"""

from __future__ import annotations

import heapq
import math
import os
import re
import string
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from arrearspark.session import checkpoint_dir

CAPACITY = 4096
END_ID = 2
GROUP_PIECES = 1000
CACHED_WORDS = 800_000
_MARKS = string.punctuation
# Letters whose lower case can depend on the letters beside them, or have more than one character.
_RARE_LETTERS = re.compile("[\u0130\u0250-\U0010FFFF]")


class WordIds(dict):
    """Token ids of words as little-endian 32-bit integers, merged once for each run of letters.

    It fits byte-level vocabularies that split at white space, then between letters and other
    characters, and normalise each word by itself: the ids of a text are those of its words.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__({"": b""})
        self.tokenizer = tokenizer
        self.to_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, word: str) -> bytes:
        letters = word.rstrip(_MARKS)
        if letters != word and letters.lower().isalpha():
            return self[letters] + self[word[len(letters):]]
        normal = word.lower() if word.isascii() else self.tokenizer.normalizer.normalize_str(word)
        if normal.isalpha():
            if not normal.isascii():
                normal = self.to_bytes.pre_tokenize_str(normal)[0][0]
            ids = [token.id for token in self.tokenizer.model.tokenize(normal)]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        self[word] = found = array("I", ids).tobytes()
        return found

    def encode(self, text: str) -> bytes:
        """Ids of a text."""
        if len(self) > CACHED_WORDS:
            self.clear()
            self[""] = b""
        if not _RARE_LETTERS.search(text):
            text = text.lower()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def _word_ids(vocabulary: str) -> WordIds:
    return WordIds(Tokenizer.from_str(vocabulary))


def balanced_windows(lengths: list[int], capacity: int) -> list[list[int]]:
    """Divide items into few windows of near-equal sums, none over ``capacity``.

    Returns the items' places by window. No item may be longer than ``capacity``. Ties are
    broken by place, so the result depends on the order of ``lengths`` alone.
    """
    if not lengths:
        return []
    count = math.ceil(sum(lengths) / capacity)
    while True:
        windows = _difference(lengths, count)
        if max(total for total, _ in windows) <= capacity:
            break
        count += max(1, count // 500)
    result = []
    for _, tree in windows:
        items, open_nodes = [], [tree]
        while open_nodes:
            node = open_nodes.pop()
            if isinstance(node, tuple):
                open_nodes.extend(node)
            else:
                items.append(node)
        result.append(sorted(items))
    return result


def _difference(lengths: list[int], count: int) -> list[tuple]:
    """Karmarkar-Karp: merge the two most uneven partitions, large windows with small ones.

    A partition lists its non-empty windows as (sum, items), the largest first.
    """
    heap = [(-length, place, [(length, place)]) for place, length in enumerate(lengths)]
    if count == 1:
        tree = 0
        for place in range(1, len(lengths)):
            tree = (tree, place)
        return [(sum(lengths), tree)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, order, one = heapq.heappop(heap)
        _, _, other = heapq.heappop(heap)
        shared = max(0, len(one) + len(other) - count)
        # The smallest windows of each meet the others' largest; the rest meet empty windows.
        merged = [*one[:len(one) - shared], *other[:len(other) - shared]]
        if shared:
            pairs = zip(one[len(one) - shared:], reversed(other[len(other) - shared:]), strict=True)
            merged += [(a + b, (left, right)) for (a, left), (b, right) in pairs]
        merged.sort(key=lambda window: -window[0])
        least = merged[-1][0] if len(merged) == count else 0
        heapq.heappush(heap, (least - merged[0][0], order, merged))
    return heap[0][2]


def _pieces(docs: DataFrame, vocabulary: str, capacity: int, with_ids: bool) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    end = END_ID.to_bytes(4, "little")
    key = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_ids(shared.value)
        for batch in batches:
            rows = []
            for place, text in enumerate(batch.column("text")):
                ids = words.encode(text.as_py() or "") + end
                for start in range(0, len(ids) // 4, capacity):
                    piece = ids[4 * start:4 * (start + capacity)]
                    rows.append((place, start, len(piece) // 4, zlib.crc32(piece), len(ids) // 4,
                                 piece if with_ids else None))
            place, *columns = zip(*rows, strict=True) if rows else [()] * 6
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(place, pa.int64())),
                 *(pa.array(c, pa.int64()) for c in columns[:4]), pa.array(columns[4], pa.binary())],
                names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"])

    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {key}, start long, length long, ids_crc32 long, doc_tokens long, ids binary")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY,
                   with_ids: bool = True) -> DataFrame:
    """Cut and pack all documents (doc_id, text) into sequences of at most ``capacity`` tokens.

    Returns a row per piece: doc_id, start (in its document), length, ids_crc32, doc_tokens,
    sequence_id, offset (in its sequence), and the ids as little-endian 32-bit integers, NULL
    unless ``with_ids``. An end token follows each document, so NULL and empty texts have one
    token, and repeated rows and ids are packed like any others. An empty table gives an empty
    result. Other columns are left out.

    ``tokenizer`` is the path, on the driver, of a vocabulary of the tokenizers library that
    splits at white space first; by default word_bpe_49k.json in the folder TOKENIZER_DIR.
    """
    path = Path(tokenizer or Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    checkpoint_dir(docs.sparkSession)
    # Stored, so that a task run again deals the same pieces to the same groups.
    pieces = _pieces(docs, path.read_text(), capacity, with_ids).checkpoint()
    groups = max(1, round(pieces.count() / GROUP_PIECES))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (group := list(batches)):
            return
        table = pa.Table.from_batches(group)
        lengths = table.column("length").to_pylist()
        full = [[place] for place, length in enumerate(lengths) if length == capacity]
        rest = [place for place, length in enumerate(lengths) if length < capacity]
        windows = balanced_windows([lengths[place] for place in rest], capacity)
        sequence, offset, order = [], [], []
        for at, window in enumerate([*full, *([rest[i] for i in w] for w in windows)]):
            used = 0
            for place in window:
                order.append(place)
                sequence.append(TaskContext.get().partitionId() << 32 | at)
                offset.append(used)
                used += lengths[place]
        table = table.take(pa.array(order, pa.int64()))
        table = table.append_column("sequence_id", pa.array(sequence, pa.int64()))
        yield from table.append_column("offset", pa.array(offset, pa.int64())).to_batches()

    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema.fields)
    return (pieces.repartition(groups)
            .mapInArrow(pack, f"{columns}, sequence_id long, offset long")
            .select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
                    F.col("offset"), "ids"))
