"""Tests for tokenization against the reference tokenizer, and for best-two-fit bin packing."""

import math
import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from frostlane.llm import packing, tokens
from tests.llm.texts import EDGE_CASE_ROWS, generate_text
from tests.support import collect_multiset, values


def read_tokenizer_definition(name: str = tokens.DEFAULT_TOKENIZER) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def expected_pieces(rows: list[tuple], capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    pieces = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), capacity)):
            pieces.append(
                (doc_id, piece, start, np.array(ids[start : start + capacity], "<u4"))
            )
    return pieces


def naive_fill_levels(lengths: list[int], capacity: int) -> list[int]:
    remaining, levels = sorted(lengths, reverse=True), []
    while remaining:
        current_bin = []
        for length in list(remaining):
            if sum(current_bin) + length <= capacity:
                current_bin.append(length)
                remaining.remove(length)
        free_space = capacity - sum(current_bin[:-1])
        pairs = [
            pair
            for pair in combinations(remaining, 2)
            if current_bin[-1] < sum(pair) <= free_space
        ]
        if pairs and len(current_bin) > 1:
            best_pair = max(pairs, key=sum)
            remaining = sorted(
                (
                    Counter(remaining) - Counter(best_pair) + Counter(current_bin[-1:])
                ).elements()
            )[::-1]
            current_bin[-1:] = best_pair
        levels.append(sum(current_bin))
    return levels


def test_two_for_one_swap_uses_fewer_bins_than_greedy_packing():
    lengths = [4, 4, 3, 3, 3, 3]
    bins = packing.best_two_fit(lengths, 10)
    assert [[lengths[item] for item in bin_items] for bin_items in bins] == [
        [4, 3, 3],
        [4, 3, 3],
    ]


@pytest.mark.parametrize("seed", range(20))
def test_best_two_fit_matches_naive_implementation(seed):
    rng = random.Random(seed)
    lengths = [rng.randint(1 + seed, rng.choice([45, 100])) for _ in range(70)]
    bins = list(packing.best_two_fit(lengths, 100))
    assert sorted(item for bin_items in bins for item in bin_items) == list(range(70))
    assert [
        sum(lengths[item] for item in bin_items) for bin_items in bins
    ] == naive_fill_levels(lengths, 100)


def test_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError, match="capacity"):
        list(packing.best_two_fit([11], 10))


@pytest.mark.parametrize("name", [tokens.DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def test_word_caching_and_eviction_preserve_token_ids(name, monkeypatch):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED_BYTES", 9000)
    rng = random.Random(3)
    encoder = tokens.CachingTokenizer(read_tokenizer_definition(name))
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))
    fragments = [" ", " ", "\n", "\x0b", "\u00a0", "It", "'s", "ΟΣ", "\u0301", "7", "."]
    fragments.append("<|endoftext|>")
    for _ in range(5):
        texts = ["".join(rng.choices(fragments, k=n)) for n in range(40)]
        ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_packs_edge_case_rows_across_shards_without_loss_or_gaps(odd):
    packed_df = packing.pack_pieces(
        tokens.tokenize_documents(odd, 500), 500, shard_pieces=60
    )
    expected = Counter(
        (*piece, ids.tobytes()) for *piece, ids in expected_pieces(EDGE_CASE_ROWS, 500)
    )
    assert collect_multiset(packed_df, "doc_id", "piece", "start", "ids") == expected
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        values(packed_df, "sequence_id", "offset", "length")
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) == 500


def test_sequences_unpack_to_original_document_tokens(corpus):
    texts = [generate_text(n, n) for n in range(40)]
    sequences_df = packing.build_training_sequences(
        packing.pack_documents(corpus(texts), capacity=64)
    )
    unpacked = Counter(
        (doc_id, part.tobytes())
        for doc_ids, offsets, ids in values(sequences_df, "doc_ids", "offsets", "ids")
        for doc_id, part in zip(
            doc_ids, np.split(np.frombuffer(ids, "<u4"), offsets[1:])
        )
    )
    pieces = expected_pieces(list(enumerate(texts)), 64)
    assert unpacked == Counter((doc_id, ids.tobytes()) for doc_id, _, _, ids in pieces)


def test_empty_input_produces_no_sequences(corpus):
    assert packing.pack_documents(corpus([])).isEmpty()


def test_corpus_packs_into_near_optimal_sequence_count(spark, sample, documents):
    packed_df = packing.query_packing(spark, sample)
    pieces = expected_pieces(values(documents, "doc_id", "text"), 4096)
    expected = Counter((*piece, len(ids), zlib.crc32(ids)) for *piece, ids in pieces)
    assert (
        collect_multiset(packed_df, "doc_id", "piece", "start", "length", "ids_crc32")
        == expected
    )
    min_sequences = math.ceil(sum(len(ids) for *_, ids in pieces) / 4096)
    assert len(collect_multiset(packed_df, "sequence_id")) <= min_sequences + 1
