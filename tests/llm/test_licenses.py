import numpy as np
from texts import documents, prose

from riskbook.llm.licenses import TEMPLATES, TemplateIndex, license_notices
from riskbook.llm.wordhash import ALPHANUMERIC, hashed_words, joined


def test_every_template_is_found_wherever_it_lies(spark):
    rows, want = [], set()
    for i, (name, text) in enumerate(TEMPLATES * 6):
        before = " ".join(prose(i, 7 * i))
        rows.append((i, f"{before}\n# {text.upper() if i % 2 else text}. {' '.join(prose(i + 1, 50))}"))
        want.add((i, name, 7 * i))
    got = {(r["doc_id"], r["license"], r["first_word"]) for r in license_notices(documents(spark, rows)).collect()}
    assert got == want


def test_edited_notice_and_odd_texts(spark):
    permission = TEMPLATES[4][1]
    rows = [(1, permission.replace("merge", "join")), (2, " ".join(permission.split()[:20])), (3, None), (4, ""), (5, "MIT License"),
            (6, " ".join(prose(1, 30_000)) + " Released under the MIT License"), (7, "Licensed under CC BY-NC 4.0. " * 2),
            (None, "Released under the MIT License"), (8, "Released under the MIT License"), (8, "Released under the MIT License")]
    got = sorted(((r["doc_id"], r["license"]) for r in license_notices(documents(spark, rows)).collect()), key=repr)
    assert got == [(1, "MIT"), (6, "MIT"), (7, "CC-BY-NC-4.0"), (8, "MIT"), (8, "MIT"), (None, "MIT")]
    assert license_notices(documents(spark, [])).count() == 0


def found(text):
    """Names of the licenses in one text."""
    words, bounds = hashed_words(np.frombuffer(text.encode(), np.uint8), np.array([0, len(text.encode())]), ALPHANUMERIC)
    runs, index = joined(words, 5), TemplateIndex(TEMPLATES)
    return {index.names[t] for _, t, *_ in index.find(runs, np.array([0, len(runs)]))}


def test_relatives_are_told_apart():
    notice = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as "
              "published by the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    for kind, version, name in (("General", "2", "GPL-2.0"), ("General", "3", "GPL-3.0"), ("Affero General", "3", "AGPL-3.0"),
                                ("Lesser General", "2.1", "LGPL-2.1")):
        assert found(notice.format(kind, version)) == {f"{name}-or-later"}
    assert found(notice.format("General", "2") + notice.format("General", "3")) == {"GPL-2.0-or-later", "GPL-3.0-or-later"}
    assert found(notice.format("General", "9")) == set()
    assert found("This work is licensed under the GNU General Public License, version 2.") == {"GPL-2.0-only"}
    bsd = dict(reversed(TEMPLATES))
    assert found(bsd["BSD-2-Clause"] + " This software is provided") == {"BSD-2-Clause"}
    assert found(bsd["BSD-3-Clause"]) == {"BSD-3-Clause"}


def test_common_licenses_are_known():
    assert found("Available under the Creative Commons Attribution 4.0 International license") == {"CC-BY-4.0"}
    assert found("see https://creativecommons.org/licenses/by-sa/3.0/") == {"CC-BY-SA-3.0"}
    assert found("the terms of the Eclipse Public License v2.0 apply") == {"EPL-2.0"}
    assert found("This is free and unencumbered software released into the public domain.") == {"Unlicense"}
    assert found("To the extent possible under law, Ann has waived all copyright and related or neighboring rights to this work") == {"CC0-1.0"}
