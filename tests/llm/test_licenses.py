import re
import textwrap
from functools import cache
from itertools import pairwise
from pathlib import Path

import pytest

from slipcast.llm.license_templates import (
    APACHE_HEADER,
    GNU_HEADER,
    MIT_TEXT,
    TEMPLATES,
    LicenseTemplate,
)
from slipcast.llm.licenses import scan_licenses
from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    apply_random_edits,
    sorted_ids,
    edge_case_rows,
    text,
)

# License files installed by Debian and its derivatives, and their SPDX identifiers.
SYSTEM_LICENSES = Path("/usr/share/common-licenses")
IDENTIFIERS = {
    **{
        name: name
        for name in (
            "Apache-2.0",
            "CC0-1.0",
            "GFDL-1.2",
            "GFDL-1.3",
            "LGPL-2.1",
            "MPL-1.1",
            "MPL-2.0",
        )
    },
    **{name: f"{name}.0" for name in ("GPL-1", "GPL-2", "GPL-3", "LGPL-2", "LGPL-3")},
    "Artistic": "Artistic-1.0",
    "BSD": "BSD-3-Clause",
}


def tokenize(doc_text):
    return [
        word.removesuffix(".0")
        for word in re.findall(r"(?:[^\W_]|(?<=\d)\.(?=\d))+", doc_text.lower())
    ]


@cache
def marks_of(template):
    return {
        bigram for phrase in template.marks for bigram in pairwise(tokenize(phrase))
    }


def dice(left, right):
    left = set(pairwise(left))
    right = set(pairwise(right))
    return 2 * len(left & right) / (len(left) + len(right))


def brute_force_best_match(words, tokenized_templates, min_dice):
    """Return a sentence's best license and Dice score by comparing it and each of its windows with every template."""
    sentence_scores, windows = [(0, "", 0)], {}
    for template_words, template in zip(tokenized_templates, TEMPLATES):
        if not marks_of(template) <= set(pairwise(words)):
            continue
        template_bigrams = set(pairwise(template_words))
        sentence_scores.append(
            (
                -dice(words, template_words),
                template.license,
                len(template_bigrams & set(pairwise(words))),
            )
        )
        for start in (
            start
            for start, bigram in enumerate(pairwise(words))
            if bigram in template_bigrams
        ):
            window_bigrams = set(pairwise(words[start : start + len(template_words)]))
            shared = window_bigrams & template_bigrams
            rank = (
                -2
                * len(shared)
                / (
                    max(len(window_bigrams), len(template_bigrams))
                    + len(template_bigrams)
                ),
                -len(shared),
                template.license,
            )
            if marks_of(template) <= window_bigrams:
                windows.setdefault(start, []).append(
                    (rank, start, start + len(template_words), shared)
                )
    best_windows = list(map(min, windows.values()))
    neg_dice, name, n_shared = min(sentence_scores)
    ranks = [(neg_dice, -n_shared, name)] + [
        rank
        for rank, start, end, shared in best_windows
        if not any(
            other_rank < rank
            and other_start < end
            and start < other_end
            and shared & other_shared
            for other_rank, other_start, other_end, other_shared in best_windows
        )
    ]
    matches = sorted(
        (neg_n_shared, neg_dice, name)
        for neg_dice, neg_n_shared, name in ranks
        if -neg_dice >= min_dice
    )
    return (matches[0][2], pytest.approx(-matches[0][1])) if matches else (None, None)


def test_every_template_is_its_own_best_match(spark):
    results = collect_by_id(
        scan_licenses(
            make_documents_df(
                spark, list(enumerate(template.text for template in TEMPLATES))
            )
        )
    )
    assert [results[doc_id][1:3] for doc_id in range(len(TEMPLATES))] == [
        (template.license, 1.0) for template in TEMPLATES
    ]


@pytest.mark.parametrize("min_dice", [0.6, 0.9])
def test_pruned_scan_matches_brute_force(spark, min_dice):
    tokenized_templates = [tokenize(template.text) for template in TEMPLATES]
    texts = [
        apply_random_edits(words, len(words) // words_per_edit, seed)
        for seed, words in enumerate(tokenized_templates)
        for words_per_edit in (4, 8, 16)
    ]
    results = collect_by_id(
        scan_licenses(
            make_documents_df(spark, list(enumerate(map(" ".join, texts)))),
            min_dice=min_dice,
        )
    )
    for doc_id, words in enumerate(texts):
        assert results[doc_id][1:3] == brute_force_best_match(
            words, tokenized_templates, min_dice
        )
    assert 0 < sum(row.license is None for row in results.values()) < len(texts)


def test_detects_notices_and_headers_embedded_in_text(spark):
    # The copyright holder is fictional.
    header = textwrap.indent(
        "Copyright 2020 Example Ltd\n\n" + textwrap.fill(APACHE_HEADER, 60), "# "
    )
    rows = [
        (1, f"{text(20_000, 1)}. RELEASED under the MIT  Licence! {text(50, 2)}"),
        (2, f"{header}\n\nimport os\n{text(500, 3)}"),
        (
            3,
            f"{text(300, 4)}\nAll rights reserved.\r\n{MIT_TEXT}\n{text(300, 5)}\nLicensed under CC BY-NC 4.0.",
        ),
        (
            4,
            "The pilot was licensed to fly, and was released under the terms of a contract. All seats reserved.",
        ),
    ]
    results = {
        doc_id: (row.license, row.licenses)
        for doc_id, row in collect_by_id(
            scan_licenses(make_documents_df(spark, rows))
        ).items()
    }
    assert results == {
        1: ("MIT", ["MIT"]),
        2: ("Apache-2.0", ["Apache-2.0"]),
        3: ("MIT", ["All-Rights-Reserved", "CC-BY-NC-4.0", "MIT"]),
        4: (None, []),
    }


def test_detects_notices_within_longer_sentences(spark):
    # The notices and copyright holders are fictional.
    cases = {
        "This project is licensed under the MIT License.": ["MIT"],
        "Copyright 2020 Acme, all rights reserved": ["All-Rights-Reserved"],
        "# Our small tool is released under\n# the ISC License for now and for ever": [
            "ISC"
        ],
        "Code is licensed under the MIT License, licensed under CC BY 4.0 is the rest": [
            "CC-BY-4.0",
            "MIT",
        ],
        "The guests gave up all rights. Reserved seats were sold at the door.": [],
        "Some of our older tools are licensed under the GNU General Public License": [],
    }
    cases |= {
        f"{text(150, 1)} {template.text.strip().rstrip('.')} {text(150, 2)}": [
            template.license
        ]
        for template in TEMPLATES
    }
    results = collect_by_id(
        scan_licenses(make_documents_df(spark, list(enumerate(cases))))
    )
    for doc_id, expected_licenses in enumerate(cases.values()):
        assert (results[doc_id].licenses, results[doc_id].dice) == (
            expected_licenses,
            1.0 if expected_licenses else None,
        )


@pytest.mark.skipif(
    not all((SYSTEM_LICENSES / name).exists() for name in IDENTIFIERS),
    reason="no licence files here",
)
def test_full_license_files_match_only_their_own_identifier(spark):
    texts = [(SYSTEM_LICENSES / name).read_text() for name in IDENTIFIERS]
    rows = scan_licenses(
        make_documents_df(spark, list(enumerate(texts)), n_partitions=7)
    ).collect()
    results = [
        (row.license, set(row.licenses) - {"All-Rights-Reserved"})
        for row in sorted(rows)
    ]
    assert results == [
        (identifier, {identifier}) for identifier in IDENTIFIERS.values()
    ]


def test_detects_spdx_tags_and_full_names_but_not_unknown_versions(spark):
    # The non-matching versions and license name are fictional.
    cases = {
        "// SPDX-License-Identifier: LGPL-2.1-or-later\nint main() {}": ["LGPL-2.1"],
        "# SPDX-License-Identifier: MIT": ["MIT"],
        "<!-- SPDX-License-Identifier: CC-BY-NC-SA-4.0 -->": ["CC-BY-NC-SA-4.0"],
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": [
            "CC-BY-4.0"
        ],
        "Photos: Creative Commons Attribution-NonCommercial-NoDerivs 3.0 Unported": [
            "CC-BY-NC-ND-3.0"
        ],
        "Licensed under the GNU General Public License, version 3.0": ["GPL-3.0"],
        "Licensed under the GNU General Public License, version 2.5.": [],
        "This work is licensed under a Creative Commons Attribution 7.0 International License.": [],
        "This work is licensed under the Zork License.": [],
        "SPDX-License-Identifier: Apache-3.0": [],
        GNU_HEADER.format(kind="General", version=4): [],
        GNU_HEADER.format(kind="Affero General", version=2): [],
    }
    results = collect_by_id(
        scan_licenses(make_documents_df(spark, list(enumerate(cases))))
    )
    assert [results[doc_id].licenses for doc_id in range(len(cases))] == list(
        cases.values()
    )


def test_ties_are_broken_by_license_name(spark):
    templates = [
        LicenseTemplate("second", "free for all"),
        LicenseTemplate("first", "Free, for all."),
    ]
    assert scan_licenses(
        make_documents_df(spark, [(1, "free for all")]), templates
    ).collect() == [(1, "first", 1.0, ["first"])]


def test_edge_case_rows_have_no_license(spark, no_documents):
    results = scan_licenses(make_documents_df(spark, edge_case_rows())).collect()
    assert sorted_ids(results) == sorted_ids(edge_case_rows()) and all(
        row[1:] == (None, None, []) for row in results
    )
    assert scan_licenses(no_documents).collect() == []


def test_plan_has_no_python_udf_or_shuffle(spark, small_folder, capsys):
    scan_licenses(spark.read.parquet(f"{small_folder}/documents.parquet")).explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)
