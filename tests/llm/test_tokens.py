"""Compare token counts and packed output with reference tokenizers run on unchunked text."""

import base64
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tiktoken
from pyspark import TaskContext
from tokenizers import Tokenizer

from tests.llm.samples import (
    documents,
    sort_rows,
    generate_text,
    records,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.support import read_file_tree
from watchbook.llm import packing
from watchbook.llm.packing import best_fit, pack_documents
from watchbook.llm.token_counts import count_tokens
from watchbook.llm.vocabulary import Vocabulary

VOCAB_FILES = [
    "byte_bpe_50k.json",
    "word_bpe_49k.json",
    "byte_bpe_50k.tiktoken",
    "piece_bpe_32k.model",
]
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
FRAGMENTS = [" "] * 8 + "the ing 's ' l 12 ! < é é 😀 語 <|endoftext|> <s>".split()
FRAGMENTS += [*"\n\t\r\x00\x1c\x85\xa0 　"]
END = 50256


def load_reference_encoder(name):
    content = Vocabulary.load(name).content
    if name.endswith(".json"):
        tokenizer = Tokenizer.from_buffer(content)
        return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
    if name.endswith(".model"):
        processor = sentencepiece.SentencePieceProcessor(model_proto=content)
        return lambda text: processor.encode(text or "")
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


def generate_edge_case_text(seed, n_fragments):
    return "".join(random.Random(seed).choices(FRAGMENTS, k=n_fragments))


@pytest.mark.parametrize("name", VOCAB_FILES)
def test_batch_encoding_matches_reference_tokenizer(name):
    texts = [None, "", *(generate_edge_case_text(n, n % 40) for n in range(3000))]
    texts += [
        space * n + end for space in " \n" for n in range(255, 260) for end in ("", "a")
    ]
    encoded = Vocabulary.load(name).encoder().encode(pa.array(texts))
    assert encoded.to_pylist() == list(map(load_reference_encoder(name), texts))


def test_encodes_millions_of_spaces():
    encoder = Vocabulary.load("byte_bpe_50k.tiktoken").encoder()
    assert len(encoder.encode(pa.array([" " * 2_000_000])).flatten()) == 2_000_000


@pytest.mark.parametrize("name", VOCAB_FILES)
def test_chunked_encoding_matches_full_text_encoding(spark, name):
    unalignable = [
        "ab" * 900,
        f"{generate_text(0, 300)}{' ' * 200}{generate_text(1, 300)}",
    ]
    texts = [
        *(generate_text(n, 400) for n in range(3)),
        *(generate_edge_case_text(n, 600) for n in range(30)),
    ]
    texts += [*unalignable, *(generate_text(0, 100)[:size] for size in range(162, 168))]
    rows = with_edge_case_rows(list(enumerate(texts)))
    docs_df = with_conflicting_columns(
        documents(spark, rows), "n_tokens", "start", "ids"
    )
    counts_df = count_tokens(docs_df, Vocabulary.load(name), 100, 64, with_ids=True)
    encode = load_reference_encoder(name)
    expected = [
        (doc_id, len((t or "").encode()), len(encode(t)), encode(t))
        for doc_id, t in rows
    ]
    assert sort_rows(map(tuple, counts_df.collect())) == sort_rows(expected)


def test_counts_long_text_in_chunks(spark):
    text = generate_text("long", 200_000, "fr")
    name = VOCAB_FILES[0]
    (row,) = count_tokens(
        documents(spark, [(1, text)]), Vocabulary.load(name)
    ).collect()
    assert tuple(row) == (
        1,
        len(text.encode()),
        len(load_reference_encoder(name)(text)),
    )


@pytest.mark.parametrize("capacity", [1, 7, 8, 100])
def test_best_fit_selects_fullest_bin_that_fits(capacity):
    lengths = sorted(
        random.Random(0).choices(range(1, capacity + 1), k=400), reverse=True
    )
    remaining_capacity = []
    for length, bin_index in zip(lengths, best_fit(lengths, capacity)):
        if candidates := [free for free in remaining_capacity if free >= length]:
            assert remaining_capacity[bin_index] == min(candidates)
        else:
            assert bin_index == len(remaining_capacity)
            remaining_capacity.append(capacity)
        remaining_capacity[bin_index] -= length


@pytest.fixture(scope="module")
def rows():
    short_docs = [(n, generate_text(n, n % 50 + 1)) for n in range(400)]
    return with_edge_case_rows([*short_docs, (400, generate_text(0, 30_000))])


def pack(docs_df, folder):
    return pack_documents(
        docs_df, Vocabulary.load(VOCAB_FILES[2]), folder, length=60, shard_bytes=100_000
    )


def test_packed_shards_round_trip_all_documents(spark, rows, tmp_path):
    packed = pack(
        with_conflicting_columns(documents(spark, rows), "ids", "shard", "offset"),
        tmp_path,
    )
    sequences = records(packed.sequences(spark))
    segments = Counter()
    shards = {
        shard_id: packed.shard(shard_id)
        for shard_id in {row["shard"] for row in sequences}
    }
    for row in sequences:
        ids, bounds, positions = (
            matrix[row["row"]] for matrix in shards[row["shard"]].values()
        )
        assert (
            ids.tobytes() == row["input_ids"] and (ids[row["n_tokens"] :] == END).all()
        )
        assert (
            sorted(set(bounds)) == row["cu_seqlens"] and bounds[-1] == row["n_tokens"]
        )
        for doc_id, offset, start, end in zip(
            row["doc_ids"], row["doc_offsets"], bounds, bounds[1:]
        ):
            assert positions[start:end].tolist() == list(range(end - start))
            segments[doc_id, offset, tuple(ids[start:end].tolist())] += 1

    encode = load_reference_encoder(VOCAB_FILES[2])
    encoded = [(doc_id, (*encode(text), END)) for doc_id, text in rows]
    expected = (
        (doc_id, i, ids[i : i + 60])
        for doc_id, ids in encoded
        for i in range(0, len(ids), 60)
    )
    assert segments == Counter(expected)
    assert (
        len(shards) > 2 and np.mean([row["n_tokens"] for row in sequences]) > 0.98 * 60
    )


def test_packing_is_deterministic_across_retries_and_partitions(
    spark, rows, tmp_path, monkeypatch
):
    distinct_rows = list(dict.fromkeys(rows))
    write_shard = packing._write_shard
    pack(documents(spark, distinct_rows), tmp_path / "steady")

    def fail_first_attempt(*args, **kwargs):
        index = write_shard(*args, **kwargs)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")
        return index

    monkeypatch.setattr(packing, "_write_shard", fail_first_attempt)
    pack(documents(spark, distinct_rows[::-1]).repartition(5), tmp_path / "flaky")
    matrices = defaultdict(set)
    for name, content in read_file_tree(tmp_path).items():
        if name.endswith(".npy"):
            matrices[name.split("/")[0]].add((name.split("/")[1], content))
    assert matrices["steady"] == matrices["flaky"]
    with pytest.raises(FileExistsError):
        pack(documents(spark, distinct_rows), tmp_path / "steady")
