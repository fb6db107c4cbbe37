"""Token counts under a unigram vocabulary, without tokenizing any word twice.

The distinct pre-tokens of a slice of texts are visited in sorted order, which walks their trie
depth first. The best segmentation of a prefix is computed once at its node and shared by all
pre-tokens below; the node where one ends stores its number of tokens.
"""

from __future__ import annotations

import math
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField

from parkwatch.llm.words import Words, annotate

VOCABULARY = "piece_bpe_32k.model"
_BEGIN = "▁"  # stands before every pre-token, as in the vocabulary
_REMEMBERED = 2_000_000  # words
_BYTE_SCORE = -30.0  # per byte of a character that no piece covers


def piece_scores(path: str) -> dict[str, float]:
    """Log probability of every normal piece of a SentencePiece vocabulary file.

    Files that store merge ranks instead of log probabilities get Zipf's law over the ranks.
    """
    import sentencepiece  # needed for token counts only

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    plain = [i for i in range(model.get_piece_size())
             if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    scores = {model.id_to_piece(i): model.get_score(i) for i in plain}
    if min(scores.values(), default=0.0) > -1000:
        return scores
    total = math.log(sum(1 / r for r in range(1, len(plain) + 1)))
    # Pieces that no merge makes carry a huge penalty in such files and are left out.
    return {p: -math.log(1 - s) - total for p, s in scores.items() if s > -1e8}


class UnigramCounter:
    """Counts the tokens of the most likely segmentation of words; fewer tokens win a tie."""

    def __init__(self, scores: dict[str, float]):
        # Every ending of a piece, so that the search for pieces that end at a character stops
        # early; those that are no piece themselves have no score.
        self.endings = {p[i:]: None for p in scores for i in range(len(p))} | scores
        # Terminal counts of earlier slices of the same task, by word hash.
        self.known, self.stored = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def count_sorted(self, words: list[str]) -> list[int]:
        """Numbers of tokens of words in sorted order."""
        score_of = self.endings.get
        path, best, count, out = "", [0.0], [0], []
        for word in words:
            shared, most = 0, min(len(path), len(word))
            while shared < most and path[shared] == word[shared]:
                shared += 1
            del best[shared + 1:], count[shared + 1:]
            path = word
            for end in range(shared + 1, len(word) + 1):
                n_bytes = 1 if word[end - 1] < "\x80" else len(word[end - 1].encode())
                top, n = best[end - 1] + n_bytes * _BYTE_SCORE, count[end - 1] + n_bytes
                for begin in range(end - 1, -1, -1):
                    score = score_of(word[begin:end], False)
                    if score is None:
                        continue
                    if score is False:
                        break
                    score += best[begin]
                    if score > top or score == top and count[begin] + 1 < n:
                        top, n = score, count[begin] + 1
                best.append(top)
                count.append(n)
            out.append(count[-1])
        return out

    def count(self, texts: pa.Array) -> list[pa.Array]:
        words = Words(texts)
        hashes, first, word = np.unique(words.hashes(), return_index=True, return_inverse=True)
        if len(self.known) > _REMEMBERED:
            self.known, self.stored = self.known[:0], self.stored[:0]
        new = np.flatnonzero(~np.isin(hashes, self.known, assume_unique=True))
        data = words.data.tobytes()
        distinct = [_BEGIN + data[a:b].decode("utf-8", "replace")
                    for a, b in zip(words.starts[first[new]].tolist(), words.ends[first[new]].tolist())]
        order = sorted(range(len(distinct)), key=distinct.__getitem__)
        made = np.zeros(len(new), np.int64)
        made[order] = self.count_sorted([distinct[i] for i in order])
        known = np.concatenate([self.known, hashes[new]])
        order = np.argsort(known)
        self.known, self.stored = known[order], np.concatenate([self.stored, made])[order]
        counts = self.stored[np.searchsorted(self.known, hashes)]
        total = np.concatenate([[0], np.cumsum(counts[word])]) if len(word) else np.zeros(1, np.int64)
        return [pa.array(words.per_text), pa.array(total[words.first[1:]] - total[words.first[:-1]])]


def count_tokens(documents: DataFrame, vocabulary: str | None = None, text: str = "text",
                 keep: list[str] | None = None) -> DataFrame:
    """Adds ``n_words`` and ``n_tokens`` to every document, in the tasks that read the texts.

    ``vocabulary`` is the path of a SentencePiece file, read where the job is built; by default
    ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names. White space only separates
    pre-tokens. Null and empty texts have 0 tokens. Columns named like the new ones are replaced.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    counter = UnigramCounter(piece_scores(path))
    fields = [StructField("n_words", LongType()), StructField("n_tokens", LongType())]
    return annotate(documents, text, fields, counter.count, keep)
