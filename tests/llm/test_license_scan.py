"""Licence scans against a search word by word, on made-up texts."""

import re

import pytest

from shoplake.llm import license_scan
from shoplake.llm.license_scan import NAMES, NOTICES, LicenseIndex

MIT, BSD = (next(t.text for t in NOTICES if t.label == label) for label in ("mit", "bsd"))
# Made-up texts: nulls, blanks, names across line breaks, cut-off names, repeated names, other alphabets, a long one.
TEXTS = [
    None, "", " \n", "MIT License", "the MIT\nLICENSE, mit-license; mit licenses", "license mit", "mit", "mitlicense",
    "GNU General Public\tLicense general public public license", "apache license " * 3, "Ünder thé MIT License é",
    f"{MIT} to deal", BSD.replace("binary", "other"), BSD.replace("source", "some").replace("met", "kept"),
    "Licensed under CC BY-NC 4.0. Licensed under CC BY 4.0", "mit and or license",
    "x y. " * 4_000 + "mit license" + " z" * 9_000, "unter der mit license und mit",
]


def _words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def _named(text):
    words, found = _words(text), []
    for name in NAMES:
        own = _words(name.text)
        found += [(name.label, i) for i in range(len(words)) if words[i : i + len(own)] == own]
    return sorted(found)


def test_names_are_found_word_for_word_in_rows_of_any_kind(spark):
    rows = [*enumerate(TEXTS), (None, "mit license"), (3, "mit license")]
    table = spark.createDataFrame([(i, t, -1) for i, t in rows], "doc_id long, text string, n_words int")
    got = sorted(
        (r.doc_id is None, r.doc_id or 0, r.n_words, sorted((p.label, p.first_word) for p in r.places if p.named))
        for r in license_scan.find_licenses(table).collect()
    )
    assert got == sorted((i is None, i or 0, len(_words(t)), _named(t)) for i, t in rows)
    assert license_scan.find_licenses(table.where("false")).count() == 0


def test_notices_survive_small_edits_but_need_their_key_phrase():
    index = LicenseIndex([*NAMES, *NOTICES])
    labels = lambda text: {index.templates[t].label for t, _, _ in index.find(text)[1]}
    assert labels(MIT) == labels(MIT.replace("associated", "related")) == {"mit"}
    assert labels(BSD) == labels(BSD.replace("conditions", "terms")) == {"bsd"}
    assert labels(BSD.replace("binary", "other")) == labels("free and unencumbered") == set()
    assert labels("Licensed under CC BY-NC 4.0. Licensed under CC BY 4.0") == {"cc-by-nc-4.0", "cc-by-4.0"}
    assert labels("licensed under the GNU General Public License, version 3") == {"gpl", "gpl-3.0"}


@pytest.mark.parametrize("slice_words", [1, 2, 7, 30])
def test_long_texts_give_the_same_places_in_slices(slice_words):
    index = LicenseIndex([*NAMES, *NOTICES])
    for text in [*TEXTS, " ".join([t or "" for t in TEXTS if len(t or "") < 1_000])]:
        assert index.find(text or "", slice_words) == index.find(text or "")
