import hashlib
import textwrap
from importlib import resources
from pathlib import Path

import pytest

from landloom.llm.license_catalog import (
    FULL_TEXT_DIGESTS,
    RESERVED,
    SCHEMA,
    built_in_licenses,
    read_license_folder,
)
from landloom.llm.license_scan import scan_licenses
from landloom.sources.namespace import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    with_clashing_columns,
)
from tests.support import get_query_plan, collect_sorted_tuples


def stored(name):
    return (
        resources.files("landloom.llm") / "license_texts" / f"{name}.txt"
    ).read_text()


def make_license_header(text, comment_prefix):
    return "".join(
        f"{comment_prefix} {line}\n"
        for line in f"Copyright 2020 A. Nobody\n\n{text}".splitlines()
    )


MIT, BSD = stored("MIT"), stored("BSD-3-Clause")
MIT_SPELLING_VARIANT = (
    MIT.upper()
    .replace('"', "”")
    .replace("SUBLICENSE", "SUB-LICENCE")
    .replace(" AND ", " & ")
)
BSD_OWNER_VARIANT = (
    f"© 1999 Someone\nAll rights reserved.\n\n{BSD.replace('HOLDER OR', 'OWNER OR')}"
)
LONG_TEXT_WITH_NOTICES = (
    f"{prose(1, 50_000)}\nReleased under the MIT Licence!\nLicensed under CC BY-NC 4.0."
)
# Each case is (text, expected licenses, expected category, whether the entire text is a known license).
CASES = [
    (
        f"MIT License\r\n\r\nCopyright (c) 2021 A. Nobody\r\n\r\n{MIT}",
        ["MIT"],
        "permissive",
        True,
    ),
    (MIT_SPELLING_VARIANT, ["MIT"], "permissive", True),
    *(
        (textwrap.indent(textwrap.fill(MIT, width), " * "), ["MIT"], "permissive", True)
        for width in (20, 37, 64)
    ),
    (MIT.replace("above copyright", "above\ncopyright"), ["MIT"], "permissive", True),
    (MIT.replace("free of charge", "for a fee"), [], None, False),
    (MIT + "Not for military use.", [], None, False),
    (BSD_OWNER_VARIANT, ["BSD-3-Clause", RESERVED], "permissive", True),
    (
        f"{textwrap.indent(stored('MPL-2.0'), '# ')}\nimport os\n",
        ["MPL-2.0"],
        "copyleft",
        False,
    ),
    (
        f"#!/bin/sh\n{make_license_header(stored('Apache-2.0'), '#')}\n# Start\nls\n",
        ["Apache-2.0"],
        "permissive",
        False,
    ),
    (
        f"/*\n{make_license_header(BSD, ' *')} */\n#include <stdio.h>\n",
        ["BSD-3-Clause"],
        "permissive",
        False,
    ),
    (
        f"package main\n{make_license_header(MIT, '//')}func main() {{}}",
        ["MIT"],
        "permissive",
        False,
    ),
    (
        f"{make_license_header(MIT + 'Not for military use.', '//')}package main",
        [],
        None,
        False,
    ),
    (LONG_TEXT_WITH_NOTICES, ["CC-BY-NC-4.0", "MIT"], "restricted", False),
    (
        "Words.\nThis work is licensed under the GNU General Public License, version 2.",
        ["GPL-2.0"],
        "copyleft",
        False,
    ),
    (
        "Words.\nCopyright 2020 Someone. All rights reserved.",
        [RESERVED],
        "reserved",
        False,
    ),
    ("This is not released under the MIT License.", [], None, False),
    *((text, [], None, False) for text in EDGE_CASE_TEXTS),
]


def test_detects_reformatted_licenses_but_not_modified_terms(spark):
    docs_df = with_clashing_columns(
        make_documents_df(spark, [text for text, *_ in CASES]),
        "digest",
        "lines",
        "category",
        "pos",
    )
    result_df = scan_licenses(docs_df, built_in_licenses(spark))
    assert collect_sorted_tuples(
        result_df, "doc_id", "licenses", "category", "is_license_text"
    ) == [(doc_id, *expected) for doc_id, (_, *expected) in enumerate(CASES)]
    assert "Python" not in get_query_plan(
        result_df
    ) and "BroadcastHashJoin" in get_query_plan(result_df)


def test_system_license_files_match_full_text_digests(spark):
    file_names = {
        name: name.removesuffix(".0") if "GPL" in name else name
        for name in FULL_TEXT_DIGESTS
    }
    files = [Path("/usr/share/common-licenses", name) for name in file_names.values()]
    if not all(map(Path.exists, files)):
        pytest.skip("This system ships no licence texts.")
    docs_df = make_documents_df(
        spark, [file.read_text().replace("https:", "http:") for file in files]
    )
    actual = collect_sorted_tuples(
        scan_licenses(docs_df, built_in_licenses(spark)),
        "doc_id",
        "licenses",
        "is_license_text",
    )
    assert actual == [(doc_id, [name], True) for doc_id, name in enumerate(file_names)]


def test_handles_custom_catalogs_duplicate_rows_and_empty_inputs(spark, tmp_path):
    (tmp_path / "House-1.0.txt").write_text(
        "Copyright <year> <owner>\n\nDo as you like,\nwhilst you can.\n"
    )
    edge_case_rows = [
        ("Twin", None, "do as you like while you can"),
        (None, "x", "text"),
    ]
    edge_case_rows += [("Blank", "x", "..."), ("Null", "x", None)]
    catalog_df = read_license_folder(spark, str(tmp_path)).union(
        create_literal_df(spark, edge_case_rows, SCHEMA)
    )
    docs_df = make_documents_df(
        spark,
        [*["Do as you like - while you can"] * 2, None, "text"],
        [None, None, 1, 1],
    )

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert collect_sorted_tuples(
        scan_licenses(docs_df, catalog_df), "doc_id", "digest", "licenses", "category"
    ) == [
        (None, digest("doasyoulikewhileyoucan"), ["House-1.0", "Twin"], "unclassified"),
        (1, digest("text"), [], None),
        (1, digest(""), [], None),
    ]
    assert (
        collect_sorted_tuples(scan_licenses(docs_df, catalog_df.limit(0)), "licenses")
        == [([],)] * 3
    )
    assert collect_sorted_tuples(scan_licenses(docs_df.limit(0), catalog_df)) == []
