"""Licence notices that the classifier has not learned from."""

from __future__ import annotations

import pytest

from tests.llm.test_text_operators import docs, prose
from tidemark.llm import licences

#: Made-up notices and denials, worded unlike those that the classifier learns from.
GRANTS = ("Our code is offered under the {}.", "Feel free to share it; the {} covers all files.", "Published by the club under the\n{}.", "Do not worry. Everything here is under the {}.")
DENIALS = ("Sadly, this is not\nreleased under the {}.", "The files were never licensed under the {}.", "The song is not covered by the {}.")


@pytest.fixture(scope="module")
def model(spark):
    return licences.train(docs(spark, [prose(9, i) for i in range(300)]))


def families(model, text):
    return [n.family for n in model.notices(text)]


def test_precision_and_recall_on_notices_kept_aside(model):
    names = [(family, name) for family, names in licences.TEMPLATES.items() if family != licences.RESERVED for name in names]
    granted = [families(model, phrase.format(name)) == [family] for phrase in GRANTS for family, name in names]
    denied = [families(model, phrase.format(name)) == [] for phrase in DENIALS for _, name in names]
    assert sum(granted) >= 0.95 * len(granted), [(p, n) for (p, n), ok in zip([(p, n) for p in GRANTS for n in names], granted) if not ok]
    assert sum(denied) >= 0.95 * len(denied), [(p, n) for (p, n), ok in zip([(p, n) for p in DENIALS for n in names], denied) if not ok]
    assert not any(families(model, text) for text in ("The general public needs a driving license, version 2.", "All contracts are confidential.", "", "\n\n"))


@pytest.mark.parametrize("name,family", [("MIT", "mit"), ("Apache-2.0", "apache"), ("BSD-3-Clause", "bsd"), ("GPL-2.0-only", "gpl"), ("LGPL-2.1-or-later", "lgpl"), ("CC-BY-NC-4.0", "cc-by-nc")])
def test_spdx_names(model, name, family):
    assert families(model, f"#!/bin/sh\n# SPDX-License-Identifier: {name}\nexit") == [family]


def test_reserved_rights_belong_to_the_licence_that_follows(model):
    bsd = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that"
    assert families(model, f"Copyright 2020, the authors.\nAll rights reserved.\n\n{bsd}") == ["bsd"]
    assert families(model, f"All rights reserved.\nA line.\n{bsd}") == ["proprietary", "bsd"]
    assert families(model, "A tale.\nAll rights reserved.") == ["proprietary"]


def test_plain_comparison_finds_the_same(model):
    """Every run of whole lines is classified by itself; the gate and the reading order must lose none."""
    lines = [prose(9, 1), "Released under the MIT License.", prose(9, 2), prose(9, 3), "Licensed under the GNU", "GPL.", prose(9, 4), "All rights reserved."]
    words = [licences._WORD.findall(line.lower()) for line in lines]
    plain = {n[0] for a in range(len(lines)) for b in range(a + 1, len(lines) + 1) if (n := model.classify(sum(words[a:b], []), []))}
    assert plain == set(families(model, "\n".join(lines))) == {"mit", "gpl", "proprietary"}


def test_empty_table(spark, model):
    none = docs(spark, []).where("false")
    assert licences.find_licences(none, licences.train(none)).count() == 0
