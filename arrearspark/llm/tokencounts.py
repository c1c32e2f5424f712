"""Token counts of whole texts, without tokenising the words that are tokens themselves.

A vocabulary whose pieces hold spaces at their start only, and no line break, never merges
across the end of a word, so a text has as many tokens as its words have. Which vocabulary
strings are one token when they stand alone is proven once, on the driver. The tasks count
those directly, and merge only the other words.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from arrearspark.llm.textblocks import extended

TOKEN_LIMIT = 4096
CACHED_WORDS = 500_000
PART_LENGTH = 1_000_000
WORDS_AT_ONCE = 200_000

# A word takes the spaces before it along; a line break stands alone.
_WORDS = re.compile(r" *[^ \n]+| +|\n")
_BREAK = re.compile(r"(?<=[^ ])[ \n]")
_SPACE = "▁"  # how pieces write a space


class WordCounts:
    """Tokens of words: one for whole tokens, and merged when first met for the others."""

    def __init__(self, model: bytes, whole: frozenset[str]):
        self.processor = SentencePieceProcessor(model_proto=model)
        self.whole = dict.fromkeys(whole, 1)
        self.known = self.whole.copy()

    def merged(self, words: list[str]) -> list[int]:
        """Tokens of each word, encoded behind a line break, which is two tokens with its prefix."""
        encoded = self.processor.encode(["\n" + word for word in words], num_threads=1)
        return [len(ids) - 2 for ids in encoded]

    def learn(self, words: set[str]) -> None:
        """Make sure that all these words are known."""
        if new := words - self.known.keys():
            if len(self.known) > CACHED_WORDS:
                self.known, new = self.whole.copy(), words - self.whole.keys()
            ordered = list(new)
            self.known.update(zip(ordered, self.merged(ordered), strict=True))

    def of_texts(self, texts: Iterable[str]) -> list[int]:
        """Tokens of each text."""
        tokens: list[int] = []
        waiting: list[tuple[int, list[str]]] = []
        size = 0

        def add_up() -> None:
            self.learn(set().union(*(words for _, words in waiting)))
            for place, words in waiting:
                tokens[place] += sum(map(self.known.__getitem__, words))
            waiting.clear()

        for place, text in enumerate(texts):
            tokens.append(0)
            for words in _word_lists(text):
                waiting.append((place, words))
                size += len(words)
                if size > WORDS_AT_ONCE:
                    add_up()
                    size = 0
        add_up()
        return tokens


def _word_lists(text: str) -> Iterator[list[str]]:
    """The words of a text, in parts, so that a long text needs no long list.

    The vocabulary puts a space before every text that is not empty.
    """
    text = " " * bool(text) + text.replace(_SPACE, " ")
    start = 0
    while start < len(text):
        found = _BREAK.search(text, start + PART_LENGTH)
        end = found.start() if found else len(text)
        yield _WORDS.findall(text, start, end)
        start = end


def whole_tokens(model: bytes) -> frozenset[str]:
    """The vocabulary strings that alone are encoded as one token.

    Raises ValueError for vocabularies whose words cannot be counted one by one.
    """
    proto = ModelProto.FromString(model)
    normal = [p.piece.replace(_SPACE, " ") for p in proto.pieces if p.type == p.NORMAL]
    rules, trainer = proto.normalizer_spec, proto.trainer_spec
    if (trainer.model_type != trainer.BPE or not trainer.byte_fallback or trainer.treat_whitespace_as_suffix
            or rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix
            or any(p.type in (p.USER_DEFINED, p.UNUSED) for p in proto.pieces)
            or not all(_WORDS.fullmatch(piece) and piece != "\n" for piece in normal)):
        raise ValueError("the vocabulary has pieces or rules that reach across words")
    counts = WordCounts(model, frozenset()).merged(normal)
    return frozenset(piece for piece, tokens in zip(normal, counts, strict=True) if tokens == 1)


@lru_cache(maxsize=1)
def _word_counts(model: bytes, whole: frozenset[str]) -> WordCounts:
    return WordCounts(model, whole)


def count_tokens(docs: DataFrame, tokenizer: str | None = None, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Add ``n_bytes`` (of UTF-8), ``n_tokens`` and ``over_limit`` to every row with a ``text``.

    Texts are read whole. NULL and empty texts have no tokens, repeated rows are counted each for
    itself, and existing columns of the three names are replaced. No special tokens are added, and
    their strings in a text are ordinary text.

    ``tokenizer`` is the path, on the driver, of a BPE vocabulary of the sentencepiece library; by
    default piece_bpe_32k.model in the folder TOKENIZER_DIR.
    """
    model = Path(tokenizer or Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).read_bytes()
    shared = docs.sparkSession.sparkContext.broadcast((model, whole_tokens(model)))
    docs = docs.drop("n_bytes", "n_tokens", "over_limit").withColumn(
        "n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    names = [*docs.columns, "n_tokens"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _word_counts(*shared.value)
        for batch in batches:
            tokens = counts.of_texts(text.as_py() or "" for text in batch.column("text"))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tokens, pa.int64())], names=names)

    return docs.mapInArrow(count, extended(docs, "n_tokens long")).withColumn(
        "over_limit", F.col("n_tokens") > limit)
