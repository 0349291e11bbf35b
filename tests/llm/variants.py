"""Brute-force reference for spelling variants that looks up every single-character edit."""

import re


def tokenize_words(text):
    lowered = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    return re.findall("[a-z\xc0-\xff]+", lowered)


def edits(word, alphabet):
    for i in range(len(word) + 1):
        prefix, suffix = word[:i], word[i:]
        yield prefix + suffix[1:]
        for letter in alphabet:
            yield from (prefix + letter + suffix, prefix + letter + suffix[1:])


def is_one_edit_apart(left, right):
    shorter, longer = sorted((left, right), key=len)
    prefix_len = next(
        (i for i, (a, b) in enumerate(zip(shorter, longer)) if a != b), len(shorter)
    )
    return (
        left != right
        and shorter[prefix_len + (len(shorter) == len(longer)) :]
        == longer[prefix_len + 1 :]
    )


def grouped(counts, min_length=5, min_count=3):
    """Yield ``(word, form, root, n, n_near, form_n)`` for each word meeting both minimums."""
    counts = {
        word: n
        for word, n in counts.items()
        if len(word) >= min_length and n >= min_count
    }
    alphabet = set("".join(counts))
    forms = {}
    n_near = {}
    for word, n in counts.items():
        if len(word) > 100:
            neighbors = {
                candidate for candidate in counts if is_one_edit_apart(word, candidate)
            }
        else:
            neighbors = (counts.keys() & edits(word, alphabet)) - {word}
        most_frequent = min(
            neighbors, key=lambda neighbor: (-counts[neighbor], neighbor), default=None
        )
        forms[word], n_near[word] = (
            most_frequent if neighbors and counts[most_frequent] >= 2 * n else None
        ), len(neighbors)
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        yield word, forms[word], root, n, n_near[word], counts.get(forms[word])
