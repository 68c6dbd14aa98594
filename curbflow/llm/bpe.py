"""Byte-pair encoding (BPE) in a single traversal of a trie of the distinct words, and decoding.

Every prefix of a BPE encoding is itself the encoding of the text that it covers. Storing the last token of each
prefix is therefore enough to recover all prefix encodings, and each last token can be derived from those of
shorter prefixes. Words with a common prefix share this state: the trie is traversed depth first, each node
computes its state once, and each leaf backtracks along its path to recover the word's tokens.

The vocabulary is loaded from a `tokenizers` JSON file: byte-level BPE with an end-of-word suffix, where words
are lowercased and never contain whitespace. Token ids and decoded texts match that library's output.
"""

import json
import re
from array import array
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    from_json,
    get,
    lit,
    size,
    transform,
)
from tokenizers import Tokenizer

from curbflow.functions.columns import ColumnOrName
from curbflow.llm.batches import (
    BatchCache,
    to_list_array,
    dictionary_encode_words,
    map_texts,
    offsets,
    expand_codes,
)

# Byte-level vocabularies map printable bytes to themselves and the rest to consecutive code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
_BYTE_CHARS = [
    chr(byte if byte in _PRINTABLE_BYTES else 0x100 + _UNPRINTABLE_BYTES.index(byte))
    for byte in range(256)
]

# Printable Latin characters, which are already normalized and behave the same in all Unicode versions.
_PLAIN_LATIN_PATTERN = re.compile(r"[!-~¡-ſ]+")

_SUPPORTED_STEPS = ["NFC", "Replace", "Lowercase", "Split", "ByteLevel"]


@dataclass(frozen=True)
class Vocabulary:
    """Tokens indexed by id, and their merge rules. Ids increase in merge order, so they also serve as merge ranks."""

    tokens: list[str]
    merges: np.ndarray
    inner_bytes: list[int]
    final_bytes: list[int]
    special_tokens: dict[str, int]
    word_pattern: str
    splitter: str

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a tokenizer JSON file on the driver. Executors do not need access to the file."""
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        model = config["model"]
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        steps = [
            *(config["normalizer"] or {}).get("normalizers", []),
            *(config["pre_tokenizer"] or {}).get("pretokenizers", []),
        ]
        if [step["type"] for step in steps] != _SUPPORTED_STEPS or not model.get(
            "end_of_word_suffix"
        ):
            raise ValueError(
                f"{path} is not a lower-casing, byte-level BPE with word ends"
            )
        ids = {**model["vocab"], **special_tokens}
        split = steps[_SUPPORTED_STEPS.index("Split")]
        merges = np.array(
            [
                (ids[left], ids[right], ids[left + right])
                for left, right in model["merges"]
            ],
            np.int32,
        )
        if (np.diff(merges[:, 2]) <= 0).any() or (merges[:, :2] >= merges[:, 2:]).any():
            raise ValueError(
                f"in {path}, the ids do not follow the order of the merges"
            )
        return cls(
            tokens=sorted(ids, key=ids.get),
            merges=merges,
            inner_bytes=[ids[char] for char in _BYTE_CHARS],
            final_bytes=[
                ids[char + model["end_of_word_suffix"]] for char in _BYTE_CHARS
            ],
            special_tokens=special_tokens,
            word_pattern=split["pattern"]["Regex"],
            splitter=json.dumps(
                {
                    **config,
                    "added_tokens": [],
                    "pre_tokenizer": split,
                    "model": {**model, "vocab": {}, "merges": []},
                }
            ),
        )


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each row of `docs` (`doc_id`, `text`) and return `doc_id`, `token_ids` and `n_tokens`.

    Null or blank texts produce no tokens, and texts are never truncated. Merges of equal rank apply leftmost
    first. Null ids and duplicate rows are preserved, and empty input gives empty output. Other columns are ignored.
    """
    encoded = docs.select("doc_id", encode("text", vocabulary).alias("token_ids"))
    return encoded.withColumn("n_tokens", size("token_ids").cast("bigint"))


def encode(text: ColumnOrName, vocabulary: Vocabulary) -> Column:
    """Encode the full text as token ids. Special tokens in the text map to their own ids, and none are added."""
    return map_texts(text, "array<int>", lambda: TextEncoder(vocabulary))


def decode(token_ids: ColumnOrName, vocabulary: Vocabulary) -> Column:
    """Map token ids to their vocabulary strings and join them with spaces. Null and unknown ids are skipped.

    Decoding is a lookup in a constant array, so a task that encodes and decodes needs only one Python worker.
    """
    tokens = from_json(lit(json.dumps(vocabulary.tokens)), "array<string>")
    return coalesce(
        array_join(transform(token_ids, lambda token_id: get(tokens, token_id)), " "),
        lit(""),
    )


class TextEncoder:
    """Encodes batches of texts. Whitespace-delimited chunks are deduplicated before pre-tokenization and encoding."""

    def __init__(self, vocabulary: Vocabulary):
        self._trie, self._remembered = TrieEncoder(vocabulary), BatchCache(
            self._encode_chunks
        )
        self._special = {
            token: array("i", [id_]).tobytes()
            for token, id_ in vocabulary.special_tokens.items()
        }
        self._special_token = re.compile(
            f"({'|'.join(map(re.escape, self._special)) or '(?!)'})"
        )
        self._find_words = regex.compile(vocabulary.word_pattern).findall
        self._splitter = Tokenizer.from_str(vocabulary.splitter)

    def __call__(self, texts: pa.StringArray) -> pa.ListArray:
        chunks, codes, bounds = dictionary_encode_words(texts)
        packed_ids = self._remembered(chunks.to_pylist())
        token_counts = (
            np.fromiter(map(len, packed_ids), np.int64) // np.dtype(np.int32).itemsize
        )
        ids_by_chunk = to_list_array(
            offsets(token_counts),
            pa.array(np.frombuffer(b"".join(packed_ids), np.int32)),
        )
        ids, bounds = expand_codes(codes, bounds, ids_by_chunk)
        return to_list_array(bounds, ids)

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        words = list(map(self._words, chunks))
        encodings = (
            self._trie.encode(set(chain.from_iterable(words)).difference(self._special))
            | self._special
        )
        return [
            b"".join(map(encodings.__getitem__, chunk_words)) for chunk_words in words
        ]

    def _words(self, chunk: str) -> list[str]:
        """Split a chunk into special tokens and words. Non-Latin text uses the Unicode tables of `tokenizers`."""
        if _PLAIN_LATIN_PATTERN.fullmatch(chunk) and not self._special_token.search(
            chunk
        ):
            return self._find_words(chunk.lower())
        words = []
        for part in self._special_token.split(chunk):
            if part in self._special:
                words.append(part)
            else:
                normalized = self._splitter.normalizer.normalize_str(part)
                words += [
                    word
                    for word, _ in self._splitter.pre_tokenizer.pre_tokenize_str(
                        normalized
                    )
                ]
        return words


class TrieEncoder:
    """Encodes sets of words in time proportional to the number of distinct prefixes."""

    _MOST_REMEMBERED_PAIRS = 500_000

    def __init__(self, vocabulary: Vocabulary):
        self._inner = vocabulary.inner_bytes
        self._final = vocabulary.final_bytes
        self._size = vocab_size = len(vocabulary.tokens)
        self._length = [1] * vocab_size
        self._right_part = [None] * vocab_size
        self._merged = {}
        self._absorbed = {}
        for left, right, merged in vocabulary.merges.tolist():
            self._length[merged] = self._length[left] + self._length[right]
            self._right_part[merged] = right
            self._merged[left * vocab_size + right] = merged

    def encode(self, words: Iterable[str]) -> dict[str, bytes]:
        """Return each word's token ids, packed as 32-bit integers."""
        if len(self._absorbed) > self._MOST_REMEMBERED_PAIRS:
            self._absorbed.clear()
        token_lengths = self._length
        vocab_size = self._size
        merge_cache = self._absorbed
        encodings = {}
        last_tokens = [None]
        stack = [iter(self._build_trie(words).items())]
        while stack:
            depth = len(stack)
            for token, child in stack[-1]:
                # Merge the new byte leftwards while the merge takes priority over the preceding prefix's encoding.
                start = depth - 1
                while start:
                    pair_key = last_tokens[start] * vocab_size + token
                    merged = (
                        merge_cache[pair_key]
                        if pair_key in merge_cache
                        else self._absorb(pair_key)
                    )
                    if merged is None:
                        break
                    token = merged
                    start = depth - token_lengths[merged]
                if type(child) is dict:
                    last_tokens.append(token)
                    stack.append(iter(child.items()))
                    break
                ids = [token]
                while start:
                    ids.append(token := last_tokens[start])
                    start -= token_lengths[token]
                encodings[child] = array("i", ids[::-1]).tobytes()
            else:
                stack.pop()
                last_tokens.pop()
        return encodings

    def _build_trie(self, words: Iterable[str]) -> dict:
        """Build a trie of nested dicts keyed by byte token id. A final byte's end-of-word id maps to the word."""
        root = {}
        inner_ids = self._inner
        final_ids = self._final
        for word in words:
            node, word_bytes = root, word.encode()
            for symbol in map(inner_ids.__getitem__, word_bytes[:-1]):
                node = node[symbol] if symbol in node else node.setdefault(symbol, {})
            node[final_ids[word_bytes[-1]]] = word
        return root

    def _absorb(self, pair_key: int) -> int | None:
        """Cache and return the merge of a token with a suffix of the preceding token, or None if none applies.

        As the preceding token was built, each of its nested right parts was in turn the last token. Such a suffix
        is only available to a merge ranked before the one that consumed it. The earliest eligible suffix is used.
        """
        suffix, token = divmod(pair_key, self._size)
        result, consumed_by = None, self._size
        while suffix is not None:
            merged = self._merged.get(suffix * self._size + token, self._size)
            if merged < consumed_by:
                result = merged
            suffix, consumed_by = self._right_part[suffix], suffix
        self._absorbed[pair_key] = result
        return result
