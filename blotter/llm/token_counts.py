"""Token counts of whole texts, with huge texts encoded in overlapping chunks.

Two neighbouring chunks are spliced where white space follows another
character: no token crosses such a place, and what follows it does not depend
on what came before. Where an overlap holds no such place that is a token
boundary in both chunks, the overlap is widened.

Other texts are counted word by word, each distinct word once, where the
tokenizer allows it: a word with the white space before it then has the same
tokens in every text.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cache, partial

import pandas as pd
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from blotter.llm.columns import with_results

CHUNK = 200_000
OVERLAP = 2_000

# White space as byte-level tokenizers know it, which is less than Python's.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORDS = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
# Characters of the longest word that is remembered.
LONGEST_WORD = 64


@cache
def load(content: str) -> Tokenizer:
    """The tokenizer without its post-processor, which trims white space off offsets and adds no tokens here."""
    return Tokenizer.from_str(json.dumps(json.loads(content) | {"post_processor": None}))


def _starts(tokenizer: Tokenizer, chunk: str, offset: int) -> list[int]:
    return [offset + a for a, _ in tokenizer.encode(chunk, add_special_tokens=False).offsets]


def always_splits(before: str, after: str) -> bool:
    """Whether no token can reach from one character to the next: letters, digits and what follows them never mix."""
    if before.isalpha():
        return not after.isalpha()
    return after.isalpha() if before.isdecimal() else after.isspace() and not before.isspace()


def count_tokens(tokenizer: Tokenizer, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Tokens of one text of any length, equal to encoding it at once."""
    if len(text) <= chunk:
        return len(tokenizer.encode(text, add_special_tokens=False))
    total, begin, end = 0, 0, chunk
    starts = _starts(tokenizer, text[:chunk], 0)
    while end < len(text):
        width = overlap
        while True:
            from_, to = max(begin, end - width), min(len(text), end - width + chunk + width)
            following = _starts(tokenizer, text[from_:to], from_)
            common = set(starts) & set(following)
            splice = next((i for i in range(end - 2, from_, -1) if i in common and always_splits(text[i - 1], text[i])), None)
            if splice is not None or from_ == begin:
                break
            width *= 4
        if splice is None:  # no safe place in the whole chunk: encode from its beginning, further on
            starts, end = _starts(tokenizer, text[begin : end + chunk], begin), min(len(text), end + chunk)
            continue
        total += sum(s < splice for s in starts)
        starts, begin, end = [s for s in following if s >= splice], splice, to
    return total + len(starts)


def counts_by_word(content: str) -> bool:
    """Whether no token of the tokenizer reaches over the place where white space follows another character."""
    settings = json.loads(content)
    split = settings.get("pre_tokenizer") or {}
    return (
        split.get("type") == "ByteLevel"
        and split.get("use_regex", True)
        and not split.get("add_prefix_space", True)
        and not settings.get("normalizer")
        and not any(t["lstrip"] or t["rstrip"] or re.search(r"\s", t["content"]) for t in settings.get("added_tokens") or [])
    )


class WordCounts(dict):
    """Tokens of words, remembering up to ``limit`` of them."""

    def __init__(self, tokenizer: Tokenizer, limit: int = 500_000):
        super().__init__()
        self.tokenizer, self.limit = tokenizer, limit

    def __missing__(self, word: str) -> int:
        count = len(self.tokenizer.encode(word, add_special_tokens=False))
        if len(word) <= LONGEST_WORD:
            if len(self) >= self.limit:
                self.clear()
            self[word] = count
        return count

    def of(self, text: str) -> int:
        return sum(map(self.__getitem__, WORDS.findall(text)))


@cache
def remembered_words(content: str) -> WordCounts | None:
    """One memory for all tasks of a Python worker; none if the tokenizer has to see whole texts."""
    return WordCounts(load(content)) if counts_by_word(content) else None


def _count(batches: Iterator[pd.Series], content: str) -> Iterator[pd.DataFrame]:
    tokenizer, words = load(content), remembered_words(content)
    for batch in batches:
        texts = [t or "" for t in batch]
        counts = [count_tokens(tokenizer, t) if words is None or len(t) > CHUNK else words.of(t) for t in texts]
        yield pd.DataFrame({"n_bytes": [len(t.encode()) for t in texts], "n_tokens": counts})


def token_counts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """doc_id, n_bytes (UTF-8) and n_tokens for every row of ``docs``; null texts count as empty.

    ``tokenizer_file`` is a tokenizer's .json file; its content goes with the tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        content = f.read()
    return with_results(docs, ["doc_id"], "text", partial(_count, content=content), "n_bytes long, n_tokens long")
