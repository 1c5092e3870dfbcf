"""Token ids of whole texts, for tokenizers that drop white space.

Such a tokenizer treats every word alone, so each distinct word of many texts
is encoded once.  Finding the words and putting their ids back in order is
array work.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from larder.llm.words import give_back_memory

# Bytes of text encoded together: more means fewer words encoded again, and more memory.
ENCODED_BYTES = 8 << 20
# Words sent to the tokenizer as one text.
TOGETHER = 1000
# How the vocabulary writes tokens that end a word.
WORD_END = "</w>"
# A character encoded between words to tell their ids apart; a word that holds it is encoded alone.
BREAK = "\x01"
# A token never spans a letter and one of these marks after it, so they are taken apart.
LETTER_MARK = r"([A-Za-zÀ-ÖØ-öø-ÿ])([.,;:!?)*#$%&])"
# How tokens written as such in a text begin; these texts are encoded as they are.
SPECIAL = "<|"


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordEncoder:
    """``encode_all(texts)``: each text's token ids as little-endian unsigned 32-bit bytes."""

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import CharDelimiterSplit

        self.tokenizer = Tokenizer.from_file(vocabulary)
        # Lower-case plain letters need no preparation but the cuts between words.
        self.plain = Tokenizer(self.tokenizer.model)
        self.plain.pre_tokenizer = CharDelimiterSplit(" ")
        vocab = self.tokenizer.get_vocab()
        self.last = np.zeros(max(vocab.values()) + 1, bool)
        self.last[[k for token, k in vocab.items() if token.endswith(WORD_END)]] = True
        self.mark = self.ids(BREAK)

    def forget(self) -> None:
        """Return the memory of the texts encoded so far to the system."""
        give_back_memory()

    def ids(self, text: str, tokenizer=None) -> np.ndarray:
        return np.array((tokenizer or self.tokenizer).encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def word_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all words in one array, where each word's begin and how many there are."""
        first, count = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        found, size = [np.zeros(0, "<u4")], 0

        def keep(at: np.ndarray, ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
            nonlocal size
            first[at], count[at] = size + starts, ends - starts
            found.append(ids)
            size += len(ids)

        def runs(at: np.ndarray, between: str):
            for k in range(0, len(at), TOGETHER):
                part = at[k : k + TOGETHER]
                yield part, between.join(words.take(pa.array(part)).to_pylist())

        flags = lambda x: x.to_numpy(zero_copy_only=False)
        plain, letters = flags(pc.match_substring_regex(words, "^[a-z]+$")), flags(pc.utf8_is_alpha(words))
        alone = flags(pc.match_substring(words, BREAK))
        other = [np.flatnonzero(~letters & ~alone & (flags(pc.binary_length(words)) > 0))]
        for which, tokenizer in ((plain, self.plain), (letters & ~plain, self.tokenizer)):
            for at, text in runs(np.flatnonzero(which), " "):
                ids = self.ids(text, tokenizer)
                ends = np.flatnonzero(self.last[ids]) + 1
                if len(ends) == len(at) and ends[-1] == len(ids):
                    keep(at, ids, np.append(0, ends[:-1]), ends)
                else:
                    other.append(at)
        single = [np.flatnonzero(alone)]
        for at, text in runs(np.concatenate(other), f" {BREAK} "):
            ids = self.ids(text)
            cuts = np.flatnonzero(ids == self.mark[0]) if len(self.mark) == 1 else []
            if len(cuts) == len(at) - 1:
                keep(at, ids, np.append(0, cuts + 1), np.append(cuts, len(ids)))
            else:
                single.append(at)
        for k in np.concatenate(single):
            ids = self.ids(words[k].as_py())
            keep(k, ids, 0, len(ids))
        return np.concatenate(found), first, count

    def encode_all(self, texts: pa.Array | list[str]) -> list[bytes]:
        texts = pc.fill_null(pa.array(texts, pa.large_string()) if isinstance(texts, list) else texts.cast(pa.large_string()), "")
        special = pc.match_substring(texts, SPECIAL)
        easy = pc.if_else(special, "", texts)
        # The tokenizer takes lower case; for plain letters it is made here, so that fewer words differ.
        easy = pc.if_else(pc.string_is_ascii(easy), pc.ascii_lower(easy), easy)
        split = pc.ascii_split_whitespace(pc.replace_substring_regex(easy, LETTER_MARK, r"\1 \2"))
        words = split.flatten().dictionary_encode()
        ids, first, count = self.word_ids(words.dictionary)
        word = words.indices.to_numpy()
        ends = np.cumsum(count[word])
        place = np.repeat(first[word] - ends + count[word], count[word])
        place += np.arange(len(place))
        data = memoryview(ids[place]).cast("B")
        cuts = 4 * np.append(0, ends)[split.offsets.to_numpy() - split.offsets[0].as_py()]
        found = [bytes(data[a:b]) for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]
        for k in np.flatnonzero(special.to_numpy(zero_copy_only=False)):
            found[k] = self.ids(texts[k].as_py()).tobytes()
        return found


@lru_cache(maxsize=2)
def encoder(vocabulary: str) -> WordEncoder:
    return WordEncoder(vocabulary)


def encoded(texts: pa.Array, vocabulary: str) -> list[bytes]:
    """Ids of each text; a null text counts as empty.  Best given about ``ENCODED_BYTES`` of text at a time."""
    return encoder(vocabulary).encode_all(texts)
