"""Token counts of whole texts without their token ids.

A tokenizer first cuts a text into pre-tokens and then spells each by itself, so a text's count is the sum, over
its distinct pre-tokens, of how often each occurs times its own number of tokens. Each task counts a pre-token once
and joins that number to its documents' frequencies. Nothing is shuffled: in large corpora most distinct pre-tokens
are rare, and moving them and their frequencies would cost more than counting them where they are.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm.text_arrays import text_slices
from tidemark.llm.text_pieces import coded_pieces, flat

#: Pieces and pre-tokens that a task remembers between batches; beyond that it starts anew.
REMEMBERED = 600_000

#: Pieces cut together; one call each would take longer, and so would one call for all.
CUT_TOGETHER = 48

#: Stands between pieces of text that are cut together: a private character in white space is its own pre-token.
MARK = " \ue000 "


class PretokenCounts:
    """How many tokens each pre-token has, counted once while it is remembered, and sums of these over texts."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        (self.mark,) = self.pretokens(MARK)
        # An added token, such as an end mark, is found before a text is cut into pre-tokens.
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.sizes: dict[str, int] = {}
        self.sums: dict[str, int] = {}

    def pretokens(self, text: str) -> list[str]:
        clean = self.tokenizer.normalizer.normalize_str(text) if self.tokenizer.normalizer else text
        return [word for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(clean)]

    def learn(self, pieces: list[str]) -> None:
        """Sum the tokens of each piece over its pre-tokens."""
        for at in range(0, len(pieces), CUT_TOGETHER):
            part = pieces[at:at + CUT_TOGETHER]
            text = MARK.join([*part, ""])
            if text.count(MARK.strip()) > len(part) or any(token in text for token in self.added):
                self.sums |= {piece: len(self.tokenizer.encode(piece, add_special_tokens=False)) for piece in part}
                continue
            group = iter(part)
            total = 0
            for word in self.pretokens(text):
                if word == self.mark:
                    self.sums[next(group)], total = total, 0
                    continue
                size = self.sizes.get(word)
                if size is None:
                    size = self.sizes[word] = len(self.tokenizer.model.tokenize(word))
                total += size

    def of_texts(self, texts: pa.Array) -> np.ndarray:
        """Each text's number of tokens."""
        if len(self.sizes) + len(self.sums) > REMEMBERED:
            self.sizes.clear()
            self.sums.clear()
        pieces, codes, rows = coded_pieces(texts)
        self.learn([piece for piece in pieces if piece not in self.sums])
        sizes = np.fromiter(map(self.sums.__getitem__, pieces), np.int64, len(pieces))
        # Frequencies: one entry for each document and distinct piece.
        keys, times = np.unique(np.repeat(np.arange(len(texts)), np.diff(rows)) << 32 | codes, return_counts=True)
        ends = np.searchsorted(keys, np.arange(len(texts) + 1) << 32)
        return np.diff(np.concatenate([[0], np.cumsum(times * sizes[keys & 0xFFFFFFFF])])[ends])


def token_counts(docs: DataFrame, tokenizer_path: str, limit: int = 2048, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Each document's size: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit``).

    Counts are those of the ``tokenizers`` library without begin and end tokens, truncation or padding; names of
    special tokens inside a text count as the tokenizer reads them. Null and empty texts have 0 bytes and tokens.
    Repeated rows and rows with a null id stay, each with its own count. An empty table gives no rows. Other columns
    are left out, whatever their names. Very long texts are counted whole, a text at a time.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = PretokenCounts(tokenizer_path)
        for batch in text_slices(batches, "text"):
            texts = batch.column("text")
            tokens = counts.of_texts(texts)
            yield pa.record_batch({
                "doc_id": batch.column("id"), "n_bytes": pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64()),
                "n_tokens": pa.array(tokens), "over_limit": pa.array(tokens > limit)})

    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return source.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def run_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Sizes of all documents under a vocabulary of lower-case words."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return token_counts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
