"""License names against a brute-force version, and templates on their own wording."""

import re
from pathlib import Path

import pytest

from marquee.llm.license_scan import PHRASES, Automaton, scan_licenses, scan_text
from marquee.llm.license_templates import TEMPLATES

TEXTS = [
    None, "", "...", "MIT License", "mit-license mit  license\nMIT, LICENSE x", "Licensed under the Apache License, Version 2.0.",
    "a CC BY-NC 4.0 b", "Licensed under CC BY-NC 4.0.", "the apache licenseé", "éa gnu general public license " * 3,
    "This work is licensed under the GNU General Public License, version 3.", "mit mit license", "cc by cc by",
]


def plain(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    found = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    places = [i for i, _ in found]
    return len(words), len(found), min(places, default=None), max(places, default=None), ",".join(sorted({x for _, x in found}))


def test_names_match_brute_force(spark):
    docs = spark.createDataFrame([(i, x, "x") for i, x in enumerate(TEXTS)] * 2, "doc_id long, text string, score string")
    rows = scan_licenses(docs).collect()
    assert len(rows) == 2 * len(TEXTS)
    for r in rows:
        assert tuple(r)[2:7] == plain(TEXTS[r.doc_id])
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))
    labels = {r.doc_id: r.labels for r in rows}
    assert (labels[5], labels[7], labels[10]) == ("apache,apache-2.0", "cc-by,cc-by-nc-4.0", "gpl,gpl-3.0")
    assert scan_licenses(docs.limit(0)).count() == 0


def test_templates_accept_their_wording_only():
    for label, template in TEMPLATES.items():
        short = re.sub(r"<<any \d+>>|<<optional>>(?:(?!<<optional>>).)*?<<end>>", " ", template, flags=re.S)
        short = re.sub(r"<<optional>>.*?<<end>>", " ", short, flags=re.S)
        full = re.sub(r"<<any \d+>>", "some one", re.sub(r"<<optional>>|<<end>>", " ", template))
        for text in (short, full):
            assert label in scan_text(f"before {text} after".encode())[5].split(",")
            words = text.split()
            words[len(words) // 2] += "x"
            assert label not in scan_text(" ".join(words).encode())[5].split(",") or "some" in text


def test_replaceable_region_is_bounded():
    automaton = Automaton("a <<any 2>> b")
    assert [automaton.match(t.split(), 0) for t in (b"a b", b"a x b", b"a x y b", b"a x y z b", b"a x")] == [2, 3, 4, None, None]


@pytest.mark.parametrize("version", [2, 3])
def test_published_gpl_wording(version):
    notice = f"""This program is free software; you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation; either version {version} of the License, or
    (at your option) any later version."""
    for text in (notice, notice.replace("either ", "").replace(""", or
    (at your option) any later version""", "")):
        assert scan_text(text.encode())[5:] == (f"gpl,gpl-{version}.0-notice", 1.0)
    published = Path(f"/usr/share/common-licenses/GPL-{version}")
    if not published.exists():
        pytest.skip("the full text is not installed")
    assert f"gpl-{version}.0-text" in scan_text(published.read_bytes())[5].split(",")


@pytest.mark.parametrize(
    ("name", "label"),
    [
        ("Apache-2.0", "apache-2.0"), ("Artistic", "artistic-1.0-clause"), ("BSD", "bsd-text"), ("CC0-1.0", "cc0-1.0-clause"),
        ("GFDL-1.2", "gfdl-1.2-notice"), ("GFDL-1.3", "gfdl-1.3-notice"), ("GPL-1", "gpl-1.0-notice"), ("LGPL-2", "lgpl-2.0-notice"),
        ("LGPL-2.1", "lgpl-2.1-notice"), ("LGPL-3", "lgpl-3.0-clause"), ("MPL-1.1", "mpl-1.1-notice"), ("MPL-2.0", "mpl-2.0-notice"),
    ],
)
def test_published_texts(name, label):
    published = Path(f"/usr/share/common-licenses/{name}")
    if not published.exists():
        pytest.skip("the full text is not installed")
    labels = [x for x in scan_text(published.read_bytes())[5].split(",") if x in TEMPLATES]
    assert labels == [label]
