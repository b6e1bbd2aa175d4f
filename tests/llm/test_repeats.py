"""Removal of repeated passages against a search of every 100-byte string. All texts are made up."""

import hashlib
import pathlib
import random
from fleetlake.llm.suffixes import suffix_array


def test_suffix_array_equals_sorted_suffixes():
    draw = random.Random(5)
    for letters in (b"a", b"ab", b"abcd", bytes(range(256))):
        for size in (0, 1, 2, 7, 40, 300):
            text = bytes(draw.choice(letters) for _ in range(size))
            assert suffix_array(text) == sorted(range(size), key=lambda i: text[i:])


def brute_force(texts):
    seen, found = set(), {}
    for document, text in sorted(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i : i + 100] = b"\1" * 100
            seen.add(data[i : i + 100])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        found[document] = (len(data), sum(gone), hashlib.sha256(kept).hexdigest())
    return found


def made_up_texts():
    draw = random.Random(7)
    word = lambda: "".join(draw.choice("abçdé") for _ in range(draw.randint(1, 9)))
    base = [word() for _ in range(400)]
    edited = list(base)
    edited[100] = edited[250] = "otherwise"
    passage = " ".join(base[20:45])
    texts = [" ".join(base), " ".join(edited), " ".join(base), passage, None, "", "short", "a" * 450]
    texts += [f"{word()} {passage} {word()}" for _ in range(8)] + ["a" * 99, "ab" * 120, "a" * 100]
    return list(enumerate(texts))
