"""Reference tables of known license texts, with columns ``(license_id, category, text)``."""

from __future__ import annotations

import re
from collections.abc import Iterator
from importlib import resources
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landloom.sources.namespace import create_literal_df

# Ordered by increasing precedence. "reserved" comes first because any granted license overrides it.
CATEGORIES = (
    "reserved",
    "public-domain",
    "permissive",
    "unclassified",
    "copyleft",
    "restricted",
)

RESERVED = "LicenseRef-All-Rights-Reserved"

# Maps each SPDX identifier to its category and the aliases used in license notices.
LICENSES = {
    "0BSD": ("public-domain", ["Zero-Clause BSD License", "BSD Zero Clause License"]),
    "Apache-2.0": ("permissive", ["Apache License, Version 2.0", "Apache License 2.0"]),
    "BSD-2-Clause": ("permissive", ["2-Clause BSD License", "Simplified BSD License"]),
    "BSD-3-Clause": ("permissive", ["3-Clause BSD License", "New BSD License"]),
    "CC0-1.0": ("public-domain", ["CC0", "CC0 1.0 Universal"]),
    "ISC": ("permissive", []),
    "MIT": ("permissive", ["MIT License (MIT)"]),
    "MPL-2.0": (
        "copyleft",
        ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"],
    ),
    "Unlicense": ("public-domain", []),
}
# The GNU licenses with their versions, and the Creative Commons licenses with their categories.
_GNU = {
    "GPL": ("General Public License", ["2.0", "3.0"]),
    "LGPL": ("Lesser General Public License", ["2.1", "3.0"]),
    "AGPL": ("Affero General Public License", ["3.0"]),
}
_CREATIVE_COMMONS = {
    "BY": ("permissive", "Attribution"),
    "BY-SA": ("copyleft", "Attribution-ShareAlike"),
    "BY-ND": ("restricted", "Attribution-NoDerivatives"),
    "BY-NC": ("restricted", "Attribution-NonCommercial"),
    "BY-NC-SA": ("restricted", "Attribution-NonCommercial-ShareAlike"),
    "BY-NC-ND": ("restricted", "Attribution-NonCommercial-NoDerivatives"),
}


def _expand_license_families() -> Iterator[tuple[str, tuple[str, list[str]]]]:
    for short_name, (title, versions) in _GNU.items():
        for version in versions:
            number = version.removesuffix(".0")
            aliases = [
                f"GNU {title}, version {number}",
                f"GNU {title} v{version}",
                f"{short_name}v{number}",
            ]
            yield f"{short_name}-{version}", ("copyleft", aliases)
    for short_name, (category, title) in _CREATIVE_COMMONS.items():
        for version, scope in (("3.0", "Unported"), ("4.0", "International")):
            yield f"CC-{short_name}-{version}", (
                category,
                [f"Creative Commons {title} {version} {scope} License"],
            )


LICENSES.update(_expand_license_families())

# Digests of the canonical full texts of the longer licenses.
FULL_TEXT_DIGESTS = {
    "Apache-2.0": "6143bef1d1029e4b1164eb0883da072914e5829c61c7fe5315220d8aab1a5ee6",
    "CC0-1.0": "06e7a72726f77ea1bb6cde2266878eb83b45a3cff7fe529cb8d9b9f4a9e52188",
    "GPL-2.0": "a74f1eeb28b124d61f4b41d1dfdae0bbf57f0626948953dde2fcf7105aed65f5",
    "GPL-3.0": "f1c58b3b6ae9cddab1a787a6f5d9a6d65b0f1b47d5d7e0bef0ec522397af3f00",
    "LGPL-2.1": "9399a25c7bf3d1056abba0b7bd3666aa103743270f45e1eff943cf42f74c2e3f",
    "LGPL-3.0": "9da940a5cdd0ef8c6da67bf24cbe851115f32bfcb87aa56b7dec93a85f943e6d",
    "MPL-2.0": "b203b68ce18fc8813145291e137d23b974d9d04de13b0366be0bb4431a2d1cb1",
}

# Fragments that precede the license name in a one-sentence notice.
_SUBJECTS = ("", "This work is", "This project is", "This software is", "This code is")
_VERBS = ("licensed under", "released under", "distributed under", "available under")
_ARTICLES = ("", "a", "the", "the terms of the")

SCHEMA = "license_id string, category string, text string"


def built_in_licenses(spark: SparkSession) -> DataFrame:
    """Return full texts (digests for long ones), standard headers and one-sentence notices of common licenses."""
    texts = [
        (spdx_id, category, text, None)
        for spdx_id, (category, _) in LICENSES.items()
        for text in _text_variants(spdx_id)
    ]
    digests = [
        (spdx_id, LICENSES[spdx_id][0], None, digest)
        for spdx_id, digest in FULL_TEXT_DIGESTS.items()
    ]
    all_rights_reserved = RESERVED, "reserved", "All rights reserved.", None
    return create_literal_df(
        spark, [*texts, *digests, all_rights_reserved], f"{SCHEMA}, digest string"
    )


def read_license_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read full license texts from files named ``<license_id>.txt``, as in the SPDX license list."""
    categories = F.create_map(
        *(
            F.lit(item)
            for spdx_id, (category, _) in LICENSES.items()
            for item in (spdx_id, category)
        )
    )
    license_id = F.regexp_replace(
        "_metadata.file_name", r"(-only|-or-later)?\.txt$", ""
    )
    return spark.read.text(folder, wholetext=True).select(
        license_id.alias("license_id"),
        F.coalesce(
            F.try_element_at(categories, license_id), F.lit("unclassified")
        ).alias("category"),
        F.col("value").alias("text"),
    )


def _text_variants(license_id: str) -> Iterator[str]:
    names = [license_id, f"{license_id} License", *LICENSES[license_id][1]]
    yield f"SPDX-License-Identifier: {license_id}"
    yield from (f"License: {name}" for name in names)
    yield from map(" ".join, product(_SUBJECTS, _VERBS, _ARTICLES, names))
    license_file = resources.files(__package__) / "license_texts" / f"{license_id}.txt"
    if license_file.is_file():
        license_text = license_file.read_text(encoding="utf-8")
        bodies = {license_text, re.sub(r"(?m)^\d\. ", "* ", license_text)}
        yield from map(
            "\n".join,
            product(["", *names, *(f"The {name}" for name in names)], sorted(bodies)),
        )
