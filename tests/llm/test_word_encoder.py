"""Tests for parity between per-word and full-text tokenization, and for worker thread counts."""

from __future__ import annotations

import os
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from random import Random
from unittest.mock import Mock, patch

import pyarrow as pa
import pytest
from pyspark import TaskContext
from tokenizers import Tokenizer
from tokenizers.models import WordLevel

from shelfwait.llm.batches import to_list_array
from shelfwait.llm.corpus import tokenizer_path
from shelfwait.llm.queries import WORD_TOKENIZER_FILE
from shelfwait.llm.word_encoder import (
    LETTERS,
    PUNCTUATION,
    TextEncoder,
    set_tokenizer_threads,
)

PROC_THREADS_DIR = "/proc/self/task"


def test_per_word_encoding_matches_full_text_encoding():
    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER_FILE, None))
    rng = Random(1)
    # Synthetic word fragments, including combining accents and invalid UTF-8 bytes.
    edge_cases = [
        "'s",
        "'S",
        "<|endoftext|>",
        "J\u030c",
        "İ",
        "Σ",
        "×",
        "\xa0",
        "7",
        "-",
        "\n",
    ]
    fragments = [
        fragment.encode()
        for fragment in [*LETTERS, *PUNCTUATION * 3, *" " * 40, *edge_cases]
    ] + [b"\xff"]
    random_texts = [b"".join(rng.choices(fragments, k=60)) for _ in range(2_000)]
    encoder = TextEncoder(tokenizer.to_str())
    for texts in (random_texts, [b"Word word, WORD?! word"], [b"", b" "], []):
        ids, offsets = encoder.encode(pa.array(texts, pa.binary()).view(pa.string()))
        decoded_texts = [text.decode(errors="replace") for text in texts]
        expected = tokenizer.encode_batch(decoded_texts, add_special_tokens=False)
        assert to_list_array(ids, offsets).to_pylist() == [
            encoding.ids for encoding in expected
        ]


def threads_started(requests):
    """Simulate a single-core task per thread request; return the total threads added after each."""
    tokenizer = Tokenizer(WordLevel({"word": 0}, unk_token="word"))
    added_counts = []
    baseline = len(os.listdir(PROC_THREADS_DIR))
    with patch.object(TaskContext, "get", return_value=Mock(cpus=lambda: 1)):
        for num_threads in requests:
            set_tokenizer_threads(num_threads)
            tokenizer.encode_batch_fast(["word"] * 100)
            added_counts.append(len(os.listdir(PROC_THREADS_DIR)) - baseline)
    return added_counts


@pytest.mark.skipif(
    not os.path.isdir(PROC_THREADS_DIR), reason="threads are counted through /proc"
)
def test_single_threaded_task_does_not_limit_later_tasks():
    with ProcessPoolExecutor(1, get_context("spawn")) as worker:
        assert worker.submit(threads_started, [None, 3]).result() == [0, 3]
