"""Tests that licence matching ignores formatting but rejects changed wording.

The copyright holders and altered licences here are synthetic test data.
"""

from __future__ import annotations

import textwrap
from importlib import resources

import pytest

from plumbline.llm import jobs
from plumbline.llm.licence_catalogue import (
    ALL_RIGHTS_RESERVED,
    built_in_catalogue,
    read_catalogue,
)
from plumbline.llm.licence_scan import scan_licences
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    uses_python_workers,
)
from tests.support.frames import assert_rows_equal


def known_text(name: str) -> str:
    return resources.files("plumbline.llm").joinpath(f"licences/{name}.txt").read_text()


def format_as_comment(text: str, prefix: str, width: int) -> str:
    return textwrap.indent(textwrap.fill(text, width, break_long_words=False), prefix)


MIT, BSD, APACHE = map(known_text, ["MIT", "BSD-3-Clause", "Apache-2.0.header"])
FULL_APACHE, FULL_GPL = map(known_text, ["Apache-2.0.full", "GPL-3.0.full"])

#: Maps each case name to (text, expected licences, whether the text is only a licence).
LICENCE_CASES = {
    "titled": (
        f"MIT License\r\n\r\nCopyright (c) 2031 Jo Doe\r\n\r\n{MIT}",
        ["MIT"],
        True,
    ),
    "shouted": (
        format_as_comment(MIT.upper().replace('"', "“"), " * ", 31),
        ["MIT"],
        True,
    ),
    "respelt": (
        MIT.replace("sublicense", "sub-\nlicence").replace(" and ", " & "),
        ["MIT"],
        True,
    ),
    "reserved": (
        f"# © Doe Ltd\n# All rights reserved.\n{format_as_comment(BSD, '# ', 20)}".replace(
            "holder nor", "owner nor"
        ),
        ["BSD-3-Clause"],
        True,
    ),
    "secure link": (APACHE.replace("http:", "https:"), ["Apache-2.0"], True),
    "source header": (
        f"{textwrap.indent(APACHE, '// ')}\nint main() {{}}",
        ["Apache-2.0"],
        False,
    ),
    "long, quoting a header": (
        FULL_GPL.replace("License", "Licence"),
        ["GPL-3.0"],
        True,
    ),
    "appendix filled in": (
        FULL_APACHE.replace("[yyyy] [name of copyright owner]", "2031 Jo Doe"),
        ["Apache-2.0"],
        True,
    ),
    "appendix left out": (
        FULL_APACHE.partition("APPENDIX: How")[0],
        ["Apache-2.0"],
        True,
    ),
    "long, one word changed": (
        FULL_APACHE.partition("APPENDIX: How")[0].replace(
            "irrevocable", "revocable", 1
        ),
        [],
        False,
    ),
    "two notices": (
        f"{generate_text(0, 30)}\n// SPDX-License-Identifier: MIT\nDistributed under the GNU GPL v3.",
        ["GPL-3.0", "MIT"],
        False,
    ),
    "inside a README": (
        f"# Tool\n\n{generate_text(1, 80)}\n## Terms\n{MIT}\n## Thanks\n{generate_text(2, 20)}",
        ["MIT"],
        False,
    ),
    "above source code": (
        f"/*\n{textwrap.indent(BSD, ' * ')} */\nint main() {{}}",
        ["BSD-3-Clause"],
        False,
    ),
    "a word to a paragraph": (
        "\n\n\n\n".join(["Intro", *MIT.split(), "Outro"]),
        ["MIT"],
        False,
    ),
    "bundled": (
        f"{LONG_TEXT}\n{FULL_GPL}\n-----\n{MIT}\n-----\n{BSD}",
        ["BSD-3-Clause", "GPL-3.0", "MIT"],
        False,
    ),
    "bundled a thousand times": (f"A part\n{MIT}\n" * 1000, ["MIT"], False),
    "inside, one letter changed": (
        f"Intro\n\n{MIT.replace('sell', 'tell')}\nOutro",
        [],
        False,
    ),
    "inside, clause added": (f"Intro\n\n{MIT}Not for profit.\n\nOutro", [], False),
    "inside, cut short": (f"Intro\n\n{MIT[:600]}", [], False),
    "at the very end": (
        f"{LONG_TEXT}\nLicenced under CC BY-SA 4.0",
        ["CC-BY-SA-4.0"],
        False,
    ),
    "footer": (
        "Hello.\nCopyright 2031 Doe. All Rights Reserved.",
        [ALL_RIGHTS_RESERVED],
        False,
    ),
    "one word changed": (MIT.replace("free of charge", "for a charge"), [], False),
    "clause added": (f"{MIT}The Software shall be used for good.", [], False),
    "other version": ("Licensed under the Apache License, Version 1.1.", [], False),
    "denied": ("This is not released under the MIT License.", [], False),
    "only a claim": ("Copyright 2031 Jo Doe", [], False),
}


@pytest.fixture(scope="module")
def findings(spark) -> dict[str, tuple]:
    docs = documents(spark, [text for text, _, _ in LICENCE_CASES.values()])
    rows = scan_licences(docs, built_in_catalogue(spark)).orderBy("doc_id").collect()
    return {
        name: (row.licences, row.is_licence_text)
        for name, row in zip(LICENCE_CASES, rows)
    }


@pytest.mark.parametrize("name", LICENCE_CASES)
def test_detects_expected_licences(findings, name):
    assert findings[name] == LICENCE_CASES[name][1:]


def test_scans_edge_case_rows_with_custom_catalogue(spark, odd_docs, no_docs, tmp_path):
    for name, text in {"One": "One!", "Twin-1.0": "ONE", "Blank": "...\n"}.items():
        (tmp_path / f"{name}.txt").write_text(text)
    catalogue = read_catalogue(spark, str(tmp_path))

    expected = {doc_id: [] for doc_id, *_ in EDGE_CASE_DOCUMENTS} | {
        4: ["One", "Twin-1.0"]
    }
    assert_rows_equal(
        scan_licences(odd_docs, catalogue).select("doc_id", "licences"),
        expected.items(),
    )
    assert scan_licences(no_docs, catalogue).isEmpty()


def test_job_finds_every_notice_in_corpus(spark, given_dir, corpus):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "All rights reserved.": ALL_RIGHTS_RESERVED,
        "Released under the MIT License.": "MIT",
    }
    expected = [
        (
            doc_id,
            " AND ".join(notices[line] for line in notices if line in text.split("\n"))
            or None,
        )
        for doc_id, text in zip(corpus["doc_id"], corpus["text"])
    ]
    result_df = jobs.licence_scan(spark, given_dir)
    assert any(licence for _, licence in expected) and not uses_python_workers(
        result_df
    )
    assert_rows_equal(result_df.select("doc_id", "licence"), expected)
