"""Known licence texts for :func:`plumbline.llm.licence_scan.scan_licences`."""

from __future__ import annotations

from collections.abc import Iterator
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.functions import sql

#: Maps SPDX identifiers to the alternative names used in licence notices.
LICENCE_ALIASES = {
    "MIT": ["Expat"],
    "ISC": [],
    "Zlib": [],
    "Unlicense": [],
    "BSD-2-Clause": ["2-Clause BSD", "Simplified BSD"],
    "BSD-3-Clause": ["3-Clause BSD", "New BSD", "Modified BSD"],
    "Apache-2.0": ["Apache License 2.0", "Apache Software License 2.0"],
    "MPL-2.0": ["Mozilla Public License 2.0"],
    "EPL-2.0": ["Eclipse Public License 2.0"],
    "GPL-2.0": ["GNU GPL 2", "GNU General Public License 2"],
    "GPL-3.0": ["GNU GPL 3", "GNU General Public License 3"],
    "LGPL-2.1": ["GNU LGPL 2.1", "GNU Lesser General Public License 2.1"],
    "LGPL-3.0": ["GNU LGPL 3", "GNU Lesser General Public License 3"],
    "AGPL-3.0": ["GNU AGPL 3", "GNU Affero General Public License 3"],
    "GFDL-1.3": ["GNU Free Documentation License 1.3"],
    "CC0-1.0": ["CC0", "CC0 1.0 Universal", "Creative Commons Zero"],
}

#: Maps abbreviated Creative Commons licence conditions to their full names.
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CREATIVE_COMMONS_VERSIONS = {"3.0": "Unported", "4.0": "International"}

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# File name suffixes in ``licences/`` for source headers and for full texts that include a title.
_HEADER_SUFFIX = ".header"
_FULL_SUFFIX = ".full"

_END_OF_TERMS = "END OF TERMS AND CONDITIONS"


def built_in_catalogue(spark: SparkSession) -> DataFrame:
    """Build a (``licence``, ``text``) catalogue from ``licences/`` and common one-line notices."""
    rows = [
        *_full_texts(),
        *_one_line_notices(),
        (ALL_RIGHTS_RESERVED, "All rights reserved."),
    ]
    values_sql = ", ".join(
        f"({sql.text(licence)}, {sql.text(text)})" for licence, text in rows
    )
    return spark.sql(f"SELECT * FROM VALUES {values_sql} AS known (licence, text)")


def read_catalogue(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    """Read a catalogue from a directory of ``<licence>.txt`` files, such as the SPDX licence list."""
    files_df = spark.read.text(catalogue_dir, wholetext=True, pathGlobFilter="*.txt")
    licence_col = F.regexp_replace("_metadata.file_name", r"\.txt$", "")
    return files_df.select(licence_col.alias("licence"), F.col("value").alias("text"))


def _full_texts() -> Iterator[tuple[str, str]]:
    """Yield ``(licence, text)`` for each bundled licence file and its common variants.

    Variants add a title to short licences, drop the appendix from long ones, and truncate source
    headers to their first paragraph.
    """
    for file in resources.files(__package__).joinpath("licences").iterdir():
        name = file.name.removesuffix(".txt")
        text = file.read_text("utf-8")
        licence = name.removesuffix(_HEADER_SUFFIX).removesuffix(_FULL_SUFFIX)
        yield licence, text
        if name.endswith(_HEADER_SUFFIX):
            yield licence, text.partition("\n\n")[0]
        elif name.endswith(_FULL_SUFFIX):
            terms, end_marker, _ = text.partition(_END_OF_TERMS)
            if end_marker:
                yield from ((licence, terms), (licence, terms + end_marker))
        else:
            for title in (
                f"{name} License",
                f"The {name} License",
                f"The {name} License ({name})",
            ):
                yield licence, f"{title}\n{text}"


def _one_line_notices() -> Iterator[tuple[str, str]]:
    """Yield ``(licence, notice)`` pairs. Synonyms of "licensed under" already match as equivalents."""
    aliases_by_licence = dict(LICENCE_ALIASES)
    for abbreviation, full_name in CREATIVE_COMMONS.items():
        for version, jurisdiction in _CREATIVE_COMMONS_VERSIONS.items():
            title = f"Creative Commons {full_name} {version}"
            aliases_by_licence[f"CC-{abbreviation}-{version}"] = [
                title,
                f"{title} {jurisdiction}",
            ]

    for licence, aliases in aliases_by_licence.items():
        yield licence, f"SPDX-License-Identifier: {licence}"
        for name in (licence, *aliases):
            yield licence, f"License: {name}"
            yield licence, f"Licensed under {name}"
            yield licence, f"Licensed under {name} License"
