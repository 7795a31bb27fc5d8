"""What the operators should give, in the plainest Python."""

import re
from collections import Counter
from collections.abc import Sequence
from itertools import combinations

from tests.llm.corpora import Document

ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
NON_SPACE = r"[^\x20\x09-\x0D]+"


def words(text: str | None, pattern: str = NON_SPACE, lower: bool = True) -> list[str]:
    text = text or ""
    return re.findall(pattern, text.encode().lower().decode() if lower else text)


def sliding_windows(items: Sequence, size: int) -> list[tuple]:
    return [
        tuple(items[start : start + size]) for start in range(len(items) - size + 1)
    ]


def positions_to_spans(positions: set[int]) -> list[tuple[int, int]]:
    starts = sorted(place for place in positions if place - 1 not in positions)
    ends = sorted(place + 1 for place in positions if place + 1 not in positions)
    return list(zip(starts, ends, strict=True))


def contamination(text: str | None, items: Sequence[Document], window: int) -> tuple:
    """A text's number of words, the spans of hit words, and the items that hit."""
    own = words(text, ALPHANUMERIC)
    hit = set()
    found = set()
    for item_id, item_text in items:
        theirs = words(item_text, ALPHANUMERIC)
        size = min(window, len(theirs))
        wanted = set(sliding_windows(theirs, size)) if size else set()
        for start, run in enumerate(sliding_windows(own, size)):
            if run in wanted:
                hit.update(range(start, start + size))
                found.add(item_id)
    return len(own), positions_to_spans(hit), sorted(found - {None})


def find_standalone_secrets(text: str | None) -> list[tuple[int, int, str]]:
    """The spans that are reported without any companion."""
    keyword = "password|passwd|secret|token|api_?key"
    kinds = (
        (
            "assign",
            rf"(?ai)({keyword})[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
            2,
            6,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    )
    found = [
        (*match.span(), kind)
        for kind, pattern, group, least in kinds
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= least
    ]
    return sorted(found, key=lambda span: span[0])


def rule_statistics(text: str | None) -> dict[str, int]:
    own = words(text, lower=False)
    lines = [line for line in (text or "").split("\n") if words(line)]
    runs = sliding_windows(own, 3)
    counts = Counter(runs)
    return {
        "n_words": len(own),
        "word_chars": sum(map(len, own)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                start + n
                for start, run in enumerate(runs)
                if counts[run] > 1
                for n in range(3)
            }
        ),
        "n_top_word": max(Counter(own).values(), default=0),
    }


def without_repeats(docs: Sequence[Document], window: int) -> list[tuple]:
    """For each row its id, its removed spans and its remaining bytes."""
    texts = [(text or "").encode() for _, text in docs]
    runs = [
        [text[n : n + window] for n in range(len(text) - window + 1)] for text in texts
    ]
    counts = Counter(run for own in runs for run in own)
    results = []
    for (doc_id, _), text, own in zip(docs, texts, runs, strict=True):
        repeated = positions_to_spans(
            {start for start, run in enumerate(own) if counts[run] > 1}
        )
        gone = {
            place for start, end in repeated for place in range(start, end + window - 1)
        }
        kept = bytes(byte for place, byte in enumerate(text) if place not in gone)
        results.append((doc_id, positions_to_spans(gone), kept))
    return results


def jaccard_components(
    docs: Sequence[Document], size: int = 5, percent: int = 80
) -> list[tuple]:
    """For each row its id, its number of shingles and the least id of its component."""
    texts = [words(text) for _, text in docs]
    sets = [
        set(map(hash, sliding_windows(own, min(size, len(own))))) if own else set()
        for own in texts
    ]
    component = list(range(len(docs)))
    for (first, ours), (second, theirs) in combinations(enumerate(sets), 2):
        common = len(ours & theirs)
        if common and 100 * common >= percent * (len(ours) + len(theirs) - common):
            old, new = component[second], component[first]
            component = [new if label == old else label for label in component]
    ids = {label: [] for label in component}
    for (doc_id, _), label in zip(docs, component, strict=True):
        ids[label] += [] if doc_id is None else [doc_id]
    return [
        (doc_id, len(own), min(ids[label], default=None))
        for (doc_id, _), own, label in zip(docs, sets, component, strict=True)
    ]
