"""Token counts and alignment against the tokenizers themselves, text by text."""

import os
import re
import tracemalloc
from collections import Counter
from hashlib import sha256
from itertools import accumulate

import pytest

from tidemark.llm import text_pieces

FOLDER = os.environ["TOKENIZER_DIR"]

#: Made-up texts: empty ones, names of special tokens, odd white space, characters outside the vocabularies, long words.
TEXTS = [None, "", " ", "  ", "a", "plain words, twice: plain words.", "a▁b", "x \n  y  ", "don't \t stop",
         "<|endoftext|> <s> </s> <unk>", "a<|endoftext|>B", " lead", "trail ", "\n", "a\n b", "é́ ﬁ 日本 \x00 \x1c z",
         "ab" * 3000, "I'LL 123½٣ 'S", "　x　 y", " x y", "plain words, twice: plain words."]


def docs_of(spark, texts):
    rows = [(i, text, "x", 1, "y") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, slice string, pairs int, n_tokens string").repartition(3)


def test_token_counts(spark):
    from tokenizers import Tokenizer

    from tidemark.llm.token_counts import token_counts
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    found = sorted(map(tuple, token_counts(docs_of(spark, TEXTS), path, limit=20).collect()))
    counts = [len(tokenizer.encode(text or "", add_special_tokens=False)) for text in TEXTS]
    assert found == [(i, len((text or "").encode()), n, n > 20) for i, (text, n) in enumerate(zip(TEXTS, counts))]
    assert token_counts(docs_of(spark, TEXTS).limit(0), path).count() == 0


def tokens(text):
    """Ids of both vocabularies, and where in the bytes of the text each token ends."""
    import sentencepiece
    import tiktoken

    from tidemark.llm.text_pieces import WORD_PATTERN, read_ranks
    ranks = read_ranks(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"))
    first = tiktoken.Encoding("ranks", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    names = [second.id_to_piece(i) for i in second.encode(text)]
    spelled = [bytes([int(name[3:5], 16)]) if re.fullmatch("<0x..>", name) else name.replace("▁", " ").encode()
               for name in names]
    if b"".join(spelled) != f" {text}".encode():
        return [], []
    ids = first.encode_ordinary(f" {text}")
    return list(zip(ids, map(first.decode_single_token_bytes, ids))), list(zip(second.encode(text), spelled))


def test_alignment(spark):
    from tidemark.llm.alignment import align
    linked, groups = [], []
    for text in TEXTS:
        a, b = tokens(text) if text else ([], [])
        spans = []
        for side in (a, b):
            ends = accumulate(len(token) for _, token in side)
            spans.append([(end - len(token), end, i) for (i, token), end in zip(side, ends)])
        common = sorted({end for _, end, _ in spans[0]} & {end for _, end, _ in spans[1]})
        starts = [0, *common[:-1]]
        groups.append([[[i for begin, _, i in side if start <= begin < end] for side in spans]
                       for start, end in zip(starts, common)])
        linked.append([(x, y) for start, end in zip(starts, common) for p, q, x in spans[0] if start <= p < end
                       for r, s, y in spans[1] if start <= r < end and p < s and r < q])
    counts = Counter(pair for pairs in linked for pair in pairs)
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    expected = []
    for i, (pairs, parts) in enumerate(zip(linked, groups)):
        written = ";".join("|".join(",".join(map(str, ids)) for ids in part) for part in parts)
        expected.append((i, sum(len(a) for a, _ in parts), sum(len(b) for _, b in parts), len(parts), len(pairs),
                         sum(counts[pair] == best[pair[1]] for pair in pairs), sum(counts[pair] for pair in pairs),
                         sha256(written.encode()).hexdigest() if written else ""))
    files = [os.path.join(FOLDER, name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]
    assert sorted(map(tuple, align(docs_of(spark, TEXTS), *files).collect())) == expected
    assert align(docs_of(spark, TEXTS).limit(0), *files).count() == 0


@pytest.mark.parametrize("name", ["run_token_counts", "run_alignment"])
def test_columns_of_the_runners(spark, name):
    from tidemark.llm import alignment, token_counts
    runner = getattr(token_counts, name, None) or getattr(alignment, name)
    found = runner(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    columns = {"run_token_counts": "doc_id n_bytes n_tokens over_limit",
               "run_alignment": "doc_id n_a n_b n_groups n_links n_best count_sum groups_sha256"}
    assert found.columns == columns[name].split()
    assert found.count() == spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.001/documents.parquet").count()


def test_ids_of_many_pieces_stay_in_lists_only_briefly():
    pieces = [str(n) for n in range(100_000)]
    tracemalloc.start()
    try:
        ids, bounds = text_pieces.encoded(lambda piece: [int(piece) + k for k in range(10)], pieces)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(ids) == 1_000_000 and list(ids[bounds[777]:bounds[778]]) == list(range(777, 787))
    assert peak < 16 * len(ids)
