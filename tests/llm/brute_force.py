"""Single-machine reference implementations of the corpus operators."""

import re
import string
import struct
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path

import numpy as np
from sentencepiece import SentencePieceProcessor


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(items: list, width: int) -> list[tuple]:
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def remove_duplicate_spans(texts: list[str | None], width: int) -> list[list[str]]:
    """Return each text's words, excluding those in a previously seen n-gram. Texts must be in corpus order."""
    seen, result = set(), []
    for tokens in map(words, texts):
        removed = set()
        for start, window in enumerate(sliding_windows(tokens, width)):
            if window in seen:
                removed.update(range(start, start + width))
            seen.add(window)
        result.append(
            [word for position, word in enumerate(tokens) if position not in removed]
        )
    return result


def text_statistics(text: str | None) -> tuple[int, ...]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    counts = Counter(sliding_windows(tokens, 3))
    covered = {
        start + i
        for start, window in enumerate(sliding_windows(tokens, 3))
        if counts[window] > 1
        for i in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(covered),
    )


def find_contamination(
    docs: dict, items: dict, width: int = 5, threshold: float = 0.8
) -> dict:
    """Map each document to the containment scores of the benchmark items that meet the threshold."""

    def get_shingles(text):
        return set(sliding_windows(re.findall(r"[^\W_]+", (text or "").lower()), width))

    item_shingles = {
        item_id: shingles
        for item_id, text in items.items()
        if (shingles := get_shingles(text))
    }
    containment = {
        doc_id: {
            item_id: len(shingles & doc_shingles) / len(shingles)
            for item_id, shingles in item_shingles.items()
        }
        for doc_id, doc_shingles in zip(docs, map(get_shingles, docs.values()))
    }
    return {
        doc_id: {
            item_id: score for item_id, score in scores.items() if score >= threshold
        }
        for doc_id, scores in containment.items()
    }


def edit_distance(a: list, b: list) -> int:
    b_tokens = np.array(b, dtype=object)
    offsets = np.arange(len(b) + 1)
    row = offsets
    for token in a:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (b_tokens != token))
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return int(row[-1])


def find_duplicate_clusters(docs: dict, width: int = 5, threshold: float = 0.8) -> dict:
    """Map each id to the smallest id in its connected component, comparing all pairs of texts that share a shingle."""
    separators = f"[{re.escape(string.punctuation + string.whitespace)}]"
    tokens = {
        doc_id: [word for word in re.split(separators, (text or "").lower()) if word]
        for doc_id, text in docs.items()
    }
    shingle_counts = {
        doc_id: Counter(
            sliding_windows(doc_tokens, min(width, len(doc_tokens)))
            if doc_tokens
            else []
        )
        for doc_id, doc_tokens in tokens.items()
    }
    inverted_index = defaultdict(list)
    for doc_id in sorted(docs):
        for feature in (docs[doc_id] or "", *shingle_counts[doc_id]):
            inverted_index[feature].append(doc_id)

    def is_near_duplicate(a, b):
        if (docs[a] or "") == (docs[b] or ""):
            return True
        n_shared = (shingle_counts[a] & shingle_counts[b]).total()
        max_length = max(len(tokens[a]), len(tokens[b]))
        return (
            n_shared
            / (shingle_counts[a].total() + shingle_counts[b].total() - n_shared)
            >= threshold
            and (max_length - edit_distance(tokens[a], tokens[b])) / max_length
            >= threshold
        )

    parents = {doc_id: doc_id for doc_id in docs}

    def find_root(doc_id):
        while parents[doc_id] != doc_id:
            doc_id = parents[doc_id]
        return doc_id

    for a, b in {
        pair
        for group in set(map(tuple, inverted_index.values()))
        for pair in combinations(group, 2)
    }:
        low, high = sorted((find_root(a), find_root(b)))
        if low != high and is_near_duplicate(a, b):
            parents[high] = low
    return {doc_id: find_root(doc_id) for doc_id in docs}


def convert_to_unigram_model(path: str, scores: np.ndarray) -> bytes:
    """Return the serialized model with new scores and an appended trainer spec that sets its type to unigram."""
    processor = SentencePieceProcessor(model_file=path)
    content = bytearray(Path(path).read_bytes())
    offset = 0
    for piece_id, score in enumerate(scores):
        score_prefix = processor.id_to_piece(piece_id).encode() + b"\x15"
        offset = content.index(
            score_prefix + struct.pack("<f", processor.get_score(piece_id)), offset
        ) + len(score_prefix)
        struct.pack_into("<f", content, offset, score)
    return bytes(content) + b"\x12\x02\x18\x01"


class ReferenceViterbi:
    """Character-level Viterbi tokenizer using dict lookups, with piece probabilities inversely proportional to rank."""

    def __init__(self, path: str):
        self.source = processor = SentencePieceProcessor(model_file=path)
        special_checks = processor.is_byte, processor.is_control, processor.is_unknown
        normal_ids = [
            i
            for i in range(len(processor))
            if not any(is_special(i) for is_special in special_checks)
        ]
        total = sum(1 / (1 - processor.get_score(i)) for i in normal_ids)
        scores = {
            i: round(-np.log((1 - processor.get_score(i)) * total) * 2**24) / 2**24
            for i in normal_ids
        }
        self.pieces = {
            processor.id_to_piece(i).replace("▁", " "): (score, [i])
            for i, score in scores.items()
        }
        self.worst = min(score for score, _ in self.pieces.values()) - 10

    def encode(self, text: str | None) -> list[int]:
        text, best = f" {text}" if text else "", [(0, 0, [])]
        for end in range(1, len(text) + 1):
            byte_fallback = self.worst, [
                self.source.piece_to_id(f"<0x{byte:02X}>")
                for byte in text[end - 1].encode()
            ]
            candidates = [
                (best[start][0] + piece[0], -start, piece[1])
                for start in range(max(end - 16, 0), end)
                if (
                    piece := self.pieces.get(
                        text[start:end], byte_fallback if start == end - 1 else None
                    )
                )
            ]
            best.append(max(candidates))
        ids, end = [], len(text)
        while end:
            ids.extend(reversed(best[end][2]))
            end = -best[end][1]
        return ids[::-1]
