"""Fast exact token ids: words repeat, so each distinct word is encoded once per worker."""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array
from collections.abc import Callable
from functools import cache

# White space as the tokenizers library understands it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
UNEVEN = re.compile(rf"[{SPACE}][{SPACE}]|(?![ \n])[{SPACE}]|\0")
RUNS = re.compile(rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
# Text whose letters and digits every Unicode version classes alike, and white space is just these two characters.
PLAIN = re.compile(r"[ -~\n\xa1-\u024f]*")
BYTE_WORDS = r" ?\p{L}+|'s|'t|'re|'ve|'m|'ll|'d| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _plain_pattern(pattern: str) -> re.Pattern:
    """A word pattern spelled out for plain text, which the standard library matches several times faster."""
    named, capitals = {"L": "", "N": ""}, "".join(map(chr, range(33, 0x250)))
    for c in sorted({*capitals, *capitals.lower()}):  # some small letters lie further on
        if (kind := unicodedata.category(c)[0]) in named:
            named[kind] += c
    # First those within a class, then those that stand alone.
    inside = lambda m: m[0].replace(r"\s", r" \n").replace(r"\p{L}", named["L"]).replace(r"\p{N}", named["N"])
    pattern = re.sub(r"\[[^\]]*\]", inside, pattern)
    for name, letters in {r"\s": r" \n", r"\p{L}": named["L"], r"\p{N}": named["N"]}.items():
        pattern = pattern.replace(name, f"[{letters}]")
    return re.compile(pattern.replace(r"\S", r"[^ \n]"), re.I if pattern.startswith("(?i)") else 0)


def _byte_letters() -> dict[int, int]:
    """The byte-level alphabet: printable bytes stand for themselves, the others for 256, 257, ..."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: 256 + i for i, b in enumerate(hidden)}


class Memory(dict):
    """A map that fills itself and keeps the entries used of late: at most two generations of ``size``."""

    def __init__(self, make: Callable[[str], bytes], size: int):
        super().__init__()
        self.make, self.size, self.older = make, size, {}

    def __missing__(self, key: str) -> bytes:
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        self[key] = value
        return value

    def age(self) -> None:
        """Start a new generation when the present one is full."""
        if len(self) > self.size:
            self.older = dict(self)
            self.clear()


class WordEncoder:
    """Ids of texts (little-endian unsigned 32-bit), which remembers the words it has seen.

    Texts are cut only where the tokenizer's own word pattern always cuts, so
    ``encode`` equals the library's result for the whole text.  Texts that
    hold one of the tokenizer's added tokens are left to the library.
    """

    def __init__(self, path: str, remembered: int = 250_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.stretches, self.words = Memory(self._stretch, remembered // 2), Memory(self._word, remembered)
        self.letters = _byte_letters()
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        normal = (spec["normalizer"] or {}).get("normalizers", [])
        # Plain text is composed already, and this splitting drops white space.
        self.lowers = [n["type"] for n in normal] == ["NFC", "Replace", "Lowercase"] and normal[1]["content"] == " "
        steps = spec["pre_tokenizer"].get("pretokenizers", [spec["pre_tokenizer"]])
        first, self.cut = steps[0], None
        if spec["normalizer"] is None and first.get("use_regex") and not first["add_prefix_space"]:
            self.cut, self.pattern = self._keeping_space, _plain_pattern(BYTE_WORDS)
        elif first["type"] == "Split" and first["behavior"] == "Removed" and r"[^\s" in first["pattern"].get("Regex", ""):
            self.cut, self.pattern = self._dropping_space, _plain_pattern(first["pattern"]["Regex"])

    @staticmethod
    def _keeping_space(text: str) -> list[str]:
        if UNEVEN.search(text):
            return RUNS.findall(text)
        return text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")

    @staticmethod
    def _dropping_space(text: str) -> list[str]:
        return text.replace("\n", " ").split(" ")

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _word(self, word: str) -> bytes:
        spelled = word.encode().decode("latin-1").translate(self.letters)
        return array("I", [t.id for t in self.tokenizer.model.tokenize(spelled)]).tobytes()

    def _plain(self, text: str) -> bytes:
        normalizer = self.tokenizer.normalizer
        plain = text.lower() if self.lowers else normalizer.normalize_str(text) if normalizer else text
        return b"".join(map(self.words.__getitem__, self.pattern.findall(plain)))

    def _stretch(self, text: str) -> bytes:
        return self._plain(text) if PLAIN.fullmatch(text) else self._whole(text)

    def encode(self, text: str) -> bytes:
        """The ids of a whole text, four bytes each."""
        if self.cut is None or any(token in text for token in self.added):
            return self._whole(text)
        self.words.age()
        if PLAIN.fullmatch(text):
            return self._plain(text)
        self.stretches.age()
        return b"".join(map(self.stretches.__getitem__, self.cut(text)))


@cache
def encoder(path: str) -> WordEncoder:
    """The worker's encoder for a tokenizer file, which every executor must be able to read."""
    return WordEncoder(path)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """``name`` in the tokenizer folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
