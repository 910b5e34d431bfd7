"""Token ids of whole texts."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from tokenizers import Encoding, Tokenizer

from issueflow.llm.words import Texts


@lru_cache(maxsize=1)
def tokenizer_at(path: str) -> Tokenizer:
    """The tokenizer in a file, loaded once per process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
    return Tokenizer.from_file(path)


def encodings(tokenizer: Tokenizer, texts: Texts, with_places: bool = False) -> Iterator[Encoding]:
    """Encode every text whole, without special tokens; with ``with_places`` tokens know which characters they stand for."""
    raw, bounds = texts.data.tobytes(), texts.offsets.tolist()
    encode = tokenizer.encode_batch if with_places else tokenizer.encode_batch_fast
    for begin, end in zip(bounds, bounds[1:], strict=False):
        yield from encode([raw[begin:end].decode()], add_special_tokens=False)


def encoded(tokenizer: Tokenizer, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts end to end, and the first of each text (one more than texts)."""
    ids = [np.array(found.ids, np.uint32) for found in encodings(tokenizer, texts)]
    return np.concatenate([np.empty(0, np.uint32), *ids]), np.cumsum([0, *map(len, ids)])
