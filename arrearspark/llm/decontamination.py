"""Find passages of benchmark questions and answers in training text.

Benchmark items are cut into windows of ten words. An Aho-Corasick automaton over the windows
scans each normalised text, and every hit is mapped back to the original. A large benchmark is
dealt over several automata, of which a task holds one at a time.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import IO

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrearspark.llm.textblocks import extended

WINDOW_WORDS = 10
AUTOMATON_BYTES = 2_000_000  # of benchmark text in one automaton
WINDOWS_TOGETHER = 10_000

# Letters and digits stay, A-Z in lower case, as does all beyond ASCII; the rest separates words.
_NORMAL = bytes(c + 32 if 65 <= c <= 90 else c if chr(c).isalnum() or c > 127 else 32
                for c in range(256))


def normalised_words(text: str | None) -> list[bytes]:
    """The lower-case words of a text as UTF-8."""
    return (text or "").encode("utf-8", "replace").translate(_NORMAL).split()


def _parts(items: Iterable[tuple[str | None, str]], size: int, most_bytes: int
           ) -> Iterator[tuple[tuple[str | None, bytes], ...]]:
    """Deal the items' words into parts for one automaton each; every window is whole in one part."""
    part: list[tuple[str | None, bytes]] = []
    held = 0
    for item, text in items:
        words = normalised_words(text)
        for at in range(0, max(1, len(words) - size + 1) if words else 0, WINDOWS_TOGETHER):
            piece = b" ".join(words[at:at + WINDOWS_TOGETHER + size - 1])
            if part and held + len(piece) > most_bytes:
                yield tuple(part)
                part, held = [], 0
            part.append((item, piece))
            held += len(piece)
    yield tuple(part)


@lru_cache(maxsize=1)
def _automaton(part: tuple[tuple[str | None, bytes], ...], size: int) -> ahocorasick.Automaton:
    """All windows of a part, each with its number of words and the items that hold it."""
    windows: dict[bytes, tuple[int, set]] = {}
    for item, text in part:
        words = text.split()
        for at in range(max(1, len(words) - size + 1)):
            window = words[at:at + size]
            windows.setdefault(b" ".join(window), (len(window), set()))[1].add(item)
    automaton = ahocorasick.Automaton()
    for window, found in windows.items():
        automaton.add_word(f" {window.decode('latin-1')} ", found)
    automaton.make_automaton()
    return automaton


def _runs(begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Unite ranges of words into runs that neither overlap nor touch, as rows of begin and end."""
    change = np.zeros(int(ends.max(initial=0)) + 2, dtype=np.int64)
    np.add.at(change, begins + 1, 1)
    np.add.at(change, ends + 1, -1)
    return np.flatnonzero(np.diff(np.cumsum(change) > 0, append=False)).reshape(-1, 2)


def _hits(words: list[bytes], automaton: ahocorasick.Automaton) -> tuple[np.ndarray, set] | None:
    """Runs of words hit by an automaton and the items found, or None."""
    normal = b" " + b" ".join(words) + b" "
    hits = list(automaton.iter(normal.decode("latin-1"))) if words and len(automaton) else []
    if not hits:
        return None
    gaps = np.flatnonzero(np.frombuffer(normal, np.uint8) == 32)
    last = np.searchsorted(gaps, [end for end, _ in hits])
    return _runs(last - [size for _, (size, _) in hits], last), {i for _, (_, own) in hits for i in own}


def _scan(text: str | None, automaton: ahocorasick.Automaton, earlier: list[tuple[np.ndarray, set]]
          ) -> tuple[int, int, list[dict], list[str]]:
    """Number of words, words hit, character spans of the hit words, and items found.

    ``earlier`` has what other automata found in the text.
    """
    original = (text or "").encode("utf-8", "replace").translate(_NORMAL)
    words = original.split()
    found = [*earlier, *filter(None, [_hits(words, automaton)])]
    if not found:
        return len(words), 0, [], []
    runs = _runs(*np.concatenate([r for r, _ in found]).T)

    source = np.frombuffer(original, np.uint8)
    inside = np.concatenate([[False], source != 32, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1]).reshape(-1, 2)
    characters = np.append(0, np.cumsum((source & 0xC0) != 0x80))
    spans = [{"begin": int(characters[edges[a, 0]]), "end": int(characters[edges[b - 1, 1]])}
             for a, b in runs]
    return (len(words), int(np.diff(runs).sum()), spans,
            sorted({i for _, own in found for i in own if i is not None}))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame,
                            window_words: int = WINDOW_WORDS,
                            automaton_bytes: int = AUTOMATON_BYTES) -> DataFrame:
    """Add n_words, n_hit, passages and items to every document.

    A word is hit if it lies in any occurrence of ``window_words`` consecutive words of an item
    (of all its words, if it has fewer). ``passages`` are runs of hit words as character spans of
    the original text, ``items`` the ids found, as sorted strings. Texts are read whole; NULL has
    no words. An item with a NULL id counts in n_hit, but is not listed. Existing columns of the
    four names are replaced.

    The benchmark may have any size: each ``automaton_bytes`` of it take one more scan, for which
    a task keeps its texts in a temporary file. The result doesn't depend on the number of scans.
    """
    docs = docs.drop("n_words", "n_hit", "passages", "items")
    items = (benchmark.where(F.col("text").isNotNull())
             .select(F.col("item_id").cast("string"), "text").toLocalIterator())
    send = docs.sparkSession.sparkContext.broadcast
    parts = [send(part) for part in _parts(items, window_words, automaton_bytes)]
    names = [*docs.columns, "n_words", "n_hit", "passages", "items"]
    span = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        earlier: dict[tuple[int, int], list[tuple[np.ndarray, set]]] = {}
        with tempfile.TemporaryFile() as file:
            for part in parts[:-1]:
                _automaton.cache_clear()  # before the next is built, so that two never take memory
                batches = _kept(batches, file) if part is parts[0] else _again(file)
                for number, batch in enumerate(batches):
                    automaton = _automaton(part.value, window_words)
                    for row, text in enumerate(batch.column("text")):
                        if found := _hits(normalised_words(text.as_py()), automaton):
                            earlier.setdefault((number, row), []).append(found)
                    del automaton
            if len(parts) > 1:
                _automaton.cache_clear()
                batches = _again(file)
            for number, batch in enumerate(batches):
                automaton = _automaton(parts[-1].value, window_words)
                found = [_scan(text.as_py(), automaton, earlier.pop((number, row), []))
                         for row, text in enumerate(batch.column("text"))]
                del automaton
                words, hit, passages, listed = zip(*found, strict=True) if found else [()] * 4
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(words, pa.int64()), pa.array(hit, pa.int64()),
                     pa.array(passages, span), pa.array(listed, pa.list_(pa.string()))], names=names)

    return docs.mapInArrow(scan, extended(
        docs, "n_words long, n_hit long, passages array<struct<begin: long, end: long>>, "
              "items array<string>"))


def _kept(batches: Iterator[pa.RecordBatch], file: IO[bytes]) -> Iterator[pa.RecordBatch]:
    """Pass batches on and write them to the file."""
    writer = None
    for batch in batches:
        writer = writer or pa.ipc.new_stream(file, batch.schema)
        writer.write_batch(batch)
        yield batch
    if writer:
        writer.close()


def _again(file: IO[bytes]) -> Iterator[pa.RecordBatch]:
    """The batches in the file, if there are any."""
    if file.tell():
        file.seek(0)
        yield from pa.ipc.open_stream(file)
