"""The encoder against the ``tokenizers`` library, and the lexicon against a plain dictionary.

All texts are made up for the tests, including the deliberately damaged ones.
"""

from __future__ import annotations

import os
import random
import sys
import unicodedata

import pytest
from tokenizers import Tokenizer

from tidepool.llm import bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


TEXTS = [
    "", " ", "a", "  two  spaces\n\n\ttabs \r\n", "don't we'll I'VE 'sx 's", "x<|endoftext|>y<|endoftext|>", "<|endoftext|", "é è Ünïcödé ß",
    "日本語のテキスト 한국어 العربية हिन्दी", "😀👩‍👩‍👧 ½ ² ٣ Ⅷ", "a b c　 d\x1c\x1d\x1e\x1f\x85e", "\x00\x01\x7f", "1234567 3.14 #$% ***",
    "a" * 5000, "ab" * 3000, "the" * 2000 + " end", "   " * 500, "\n" * 300 + "x",
]


def test_encoder_equals_the_library(library):
    rng = random.Random(5)
    letters = [chr(c) for c in range(sys.maxunicode + 1) if unicodedata.category(chr(c)) != "Cs"]
    noise = ["".join(rng.choices(letters, k=200)) for _ in range(200)]
    noise += ["".join(rng.choices(" \n'stea1.,éß", k=300)) for _ in range(300)]
    encoder = bpe.Encoder(bpe.load_vocabulary(PATH), None)
    for text in TEXTS + noise:
        expected = library.encode(text, add_special_tokens=False)
        assert encoder.encode([text])[0].tolist() == expected.ids, repr(text[:80])


def test_every_character_splits_as_in_the_library(library):
    encoder = bpe.Encoder(bpe.load_vocabulary(PATH), None)
    letters = [chr(c) for c in range(sys.maxunicode + 1) if not 0xD800 <= c < 0xE000 and unicodedata.category(chr(c)) not in ("Cn", "Co")]
    for at in range(0, len(letters), 400):
        text = "".join(f"a{c}1{c}. {c}" for c in letters[at:at + 400])
        assert encoder.encode([text])[0].tolist() == library.encode(text, add_special_tokens=False).ids, hex(ord(letters[at]))


def test_lexicon_is_minimal_and_finds_its_words(tmp_path):
    rng = random.Random(1)
    words = {"".join(rng.choices("abc", k=rng.randrange(1, 9))) + rng.choice(["", "ing", "tion"]) for _ in range(3000)}
    entries = {w.encode(): [i, i * 7 % 50257] for i, w in enumerate(sorted(words))}
    file = tmp_path / "lexicon"
    file.write_bytes(bpe.compile_lexicon(sorted(entries.items())))
    lexicon = bpe.Lexicon(str(file))
    others = [b"", b"zzz", b"ab\xff", b"abcabcabcabcabc"] + [w + b"q" for w in entries]
    assert lexicon.find([*entries, *others]) == [*entries.values(), *[None] * len(others)]
    endings = {tuple(sorted(w[i:] for w in entries if w[:i] == p)) for w in list(entries)[:200] for i in range(len(w) + 1) for p in [w[:i]]}
    assert len(lexicon.finals) >= len(endings)
    assert len(lexicon.finals) < sum(map(len, entries)) / 3
    file.write_bytes(bpe.compile_lexicon([]))
    assert bpe.Lexicon(str(file)).find([b"a"]) == [None]


def test_tables_round_trip(spark, library):
    rows = [(i, text, 0) for i, text in enumerate([*TEXTS, None, "same", "same"])] + [(None, "no id", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids int")
    lexicon = bpe.build_lexicon(docs, PATH, max_words=100)
    found = bpe.decode_ids(bpe.encode_texts(docs, PATH, lexicon), PATH).collect()
    expected = {i: library.encode(text or "", add_special_tokens=False).ids for i, text, _ in rows}
    assert {r["doc_id"]: r["token_ids"] for r in found} == expected
    assert {r["doc_id"]: r["text"] for r in found} == {i: text or "" for i, text, _ in rows}
    empty = docs.limit(0)
    assert bpe.encode_texts(empty, PATH, bpe.build_lexicon(empty, PATH)).count() == 0
