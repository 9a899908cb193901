"""Token ids of whole texts with a public tokenizer file, one Arrow batch at a time.

The tokenizer drops white space and never joins characters across it, so the
ids of a text are those of its words in turn.  Each distinct word of a batch is
encoded once; a word made of Latin letters and closing ASCII punctuation is
encoded as those two parts, which the tokenizer's own pattern separates too.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelhouse.llm.text import words

#: Letters that stay as they are under NFC, then ASCII punctuation.
_LETTERS = "^[A-Za-zÀ-ÖØ-öø-ÿ]+"
_PLAIN = _LETTERS + r"[!-/:-@\[-`{-~]*$"
_CLOSING = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_GROUP = 1000


def default_path() -> str:
    """``word_bpe_49k.json`` in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordTokenizer:
    """Encodes texts with a BPE tokenizer file whose tokens mark word ends with ``</w>``."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.whole = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        spec |= {"normalizer": None, "pre_tokenizer": {
            "type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}}
        self.parts = Tokenizer.from_str(json.dumps(spec))
        vocabulary = self.whole.get_vocab()
        self.size = max(vocabulary.values()) + 1
        self.ends = np.zeros(self.size, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def _encode_parts(self, parts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of lower-case parts that the pattern doesn't split, and how many each has; '' has none."""
        full = pc.greater(pc.binary_length(parts), 0)
        listed = parts.filter(full).to_pylist()
        groups = [listed[i:i + _GROUP] for i in range(0, len(listed), _GROUP)]
        encoded = self.parts.encode_batch_fast(groups, is_pretokenized=True, add_special_tokens=False)
        ids = np.concatenate([np.asarray(e.ids, np.int32) for e in encoded] or [np.zeros(0, np.int32)])
        sizes = np.zeros(len(parts), np.int64)
        sizes[full.to_numpy(zero_copy_only=False)] = np.diff(np.flatnonzero(self.ends[ids]) + 1, prepend=0)
        return ids, sizes

    def _encode_words(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of each word of ``vocabulary``, and how many each has."""
        is_plain = pc.match_substring_regex(vocabulary, _PLAIN)
        plain = vocabulary.filter(is_plain)
        stems = pc.utf8_rtrim(plain, _CLOSING)
        tails = pc.replace_substring_regex(plain, _LETTERS, "")
        others = self.whole.encode_batch_fast(
            vocabulary.filter(pc.invert(is_plain)).to_pylist(), add_special_tokens=False)

        flat, total = [], 0
        first, size = np.zeros((2, len(vocabulary), 2), np.int64)  # of two parts a word; others have one
        chosen = is_plain.to_numpy(zero_copy_only=False)
        for k, column in enumerate((pc.utf8_lower(stems), tails)):
            coded = column.dictionary_encode()
            codes = coded.indices.to_numpy(zero_copy_only=False)
            ids, sizes = self._encode_parts(coded.dictionary)
            first[chosen, k] = (total + np.cumsum(sizes) - sizes)[codes]
            size[chosen, k] = sizes[codes]
            flat.append(ids)
            total += len(ids)
        sizes = np.array([len(e.ids) for e in others], np.int64)
        first[~chosen, 0] = total + np.cumsum(sizes) - sizes
        size[~chosen, 0] = sizes
        flat += [np.asarray(e.ids, np.int32) for e in others]
        return gather(np.concatenate(flat), first.ravel(), size.ravel()), size.sum(axis=1)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids (int32) of all texts in turn, and the offsets of each; null counts as empty."""
        found = words(texts)
        ids, sizes = self._encode_words(found.vocabulary)
        counts = sizes[found.codes]
        return (gather(ids, (np.cumsum(sizes) - sizes)[found.codes], counts),
                np.concatenate([[0], np.cumsum(counts)])[found.starts])


def gather(flat: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The runs ``flat[first[i]:first[i] + size[i]]`` in turn."""
    ends = np.cumsum(size)
    places = np.repeat(first - ends + size, size)
    places += np.arange(len(places))
    return flat[places]


@lru_cache(maxsize=2)
def tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)
