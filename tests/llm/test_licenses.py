import math
import random
from collections import Counter
from pathlib import Path
from textwrap import indent

import pytest
from pyspark.sql import functions as F

from monthfold.llm.license_templates import (
    PROPRIETARY,
    LICENSE_TEXTS,
    standard_templates,
)
from monthfold.llm.licenses import UNRECOGNISED, match_passages, scan_licenses
from tests.llm.support import EDGE_CASE_TEXTS, index_by_id, random_text
from tests.support import to_multiset, create_df

# The repositories, authors and notices in this module are synthetic test data.
FILE_SCHEMA = "doc_id bigint, repo string, path string, text string"
NOTICES = {
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "It is fast. Distributed under the MIT licence. Have fun.": "MIT",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under the GNU General Public License, version 2.": "GPL-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Licensed under CC BY 4.0.": "CC-BY-4.0",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD-3-Clause",
    "/* SPDX-License-Identifier: GPL-2.0-only */": "GPL-2.0",
    "# SPDX-License-Identifier: GPL-3.0-or-later": "GPL-3.0",
    "# SPDX-License-Identifier: LGPL-2.1-or-later": "LGPL-2.1",
    "Copyright (c) 2021 Example Ltd. All rights reserved.": PROPRIETARY,
    "All rights reserved.\nReleased under the ISC License.": "ISC",
    "Licensed under CC BY-NC-ND 4.0.": "CC-BY-NC-ND-4.0",
    "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 "
    "International License.": "CC-BY-NC-ND-4.0",
    "License: MIT": "MIT",
    "\n# This source code is licensed under the MIT license found in the\n"
    "# LICENSE file in the root directory of this source tree.\n": "MIT",
    "Licensed under the Example Corporate Terms.": UNRECOGNISED,
    "Licensed under CC BY-NC 3.0.": UNRECOGNISED,
    "Licensed under the Apache License, Version 1.1.": UNRECOGNISED,
    "This work is not licensed under the MIT License.": UNRECOGNISED,
    "All rights reserved.\nSPDX-License-Identifier: BUSL-1.1": UNRECOGNISED,
    "SPDX-License-Identifier: MIT OR Apache-2.0": UNRECOGNISED,
    "SPDX-License-Identifier: MIT AND LicenseRef-Example": UNRECOGNISED,
    "The valve is released under pressure.": None,
    "You need a driving licence for that.": None,
}


def test_detects_notices_and_headers_anywhere_in_text(spark):
    license_by_text = {
        f"{random_text(0, 20_000)}\n{notice}\n{random_text(1)}": name
        for notice, name in NOTICES.items()
    }
    for name, text in LICENSE_TEXTS.items():
        header = f"Copyright 2020 A. Writer. All rights reserved.\n\n{text}"
        license_by_text[
            f"{indent(header, '# ', bool)}\n\nimport os\n{random_text(2, 300)}"
        ] = name
        license_by_text[f"{header}\n\n{random_text(3, 300)}"] = name
    input_df = create_df(
        spark,
        FILE_SCHEMA,
        [(n, "r", f"{n}.py", text) for n, text in enumerate(license_by_text)],
    )
    rows = index_by_id(scan_licenses(input_df))
    assert [rows[n].license for n in range(len(license_by_text))] == [
        *license_by_text.values()
    ]


def test_detects_every_template_as_notice_and_license_file(spark):
    input_rows, expected = [], []
    for n, (name, text) in enumerate(standard_templates()):
        notice = f"{random_text(0)}\n\n{indent(text, '# ', bool)}\n\n{random_text(1)}"
        input_rows += [(n, f"r{n}", "LICENSE", text), (n, f"r{n}", "main.py", notice)]
        expected += [(n, name, "declared")] * 2
    result_df = scan_licenses(create_df(spark, FILE_SCHEMA, input_rows))
    assert to_multiset(result_df, "doc_id", "license", "origin") == to_multiset(
        expected
    )


@pytest.mark.parametrize("threshold", [0.3, 0.65])
def test_scan_with_custom_templates_matches_exhaustive_scoring(spark, threshold):
    templates = [("A", "red green green blue"), ("B", "Été red pink")]
    rng = random.Random(0)
    words = "red green blue pink ÉTÉ grey teal plum sand rust".split()
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 12))) for _ in range(1000)]
    texts += [
        f"{'red green green blue ' * 30}{random_text(n, n).replace('.', '')}"
        for n in range(200)
    ]
    input_df = create_df(
        spark, FILE_SCHEMA, [(n, "r", f"{n}.py", text) for n, text in enumerate(texts)]
    )
    scored_df = match_passages(
        input_df.withColumnRenamed("doc_id", "key"), templates, threshold
    )
    expected = to_multiset(scored_df, "key", "license", "similarity")
    result_df = scan_licenses(input_df, templates, threshold).filter(
        F.col("origin") == "declared"
    )
    assert (
        expected
        and to_multiset(result_df, "doc_id", "license", "similarity") == expected
    )


def test_similarity_is_cosine_of_tf_idf_vectors(spark):
    templates = [("A", "red green green blue"), ("B", "red pink")]
    passage = "green blue blue grey"

    def count_terms(text):
        words = text.split()
        return Counter([*words, *zip(words, words[1:])])

    def compute_tf_idf(text):
        doc_freq = {
            term: sum(term in count_terms(t) for _, t in templates)
            for term in count_terms(text)
        }
        weights = {
            term: (1 + math.log(count)) * math.log1p(2 / max(1, doc_freq[term]))
            for term, count in count_terms(text).items()
        }
        return Counter(
            {term: w / math.hypot(*weights.values()) for term, w in weights.items()}
        )

    cosine = sum(
        w * compute_tf_idf(templates[0][1])[term]
        for term, w in compute_tf_idf(passage).items()
    )
    passages_df = create_df(spark, "key int, text string", [(0, passage)])
    [match] = match_passages(passages_df, templates, 0).collect()
    assert (match.license, match.similarity) == ("A", pytest.approx(cosine, abs=1e-6))


def test_file_inherits_from_nearest_license_file_in_repository(spark, any_size):
    cases = [
        ("a", "LICENSE", LICENSE_TEXTS["MIT"], "MIT", "LICENSE"),
        ("a", "main.py", random_text(0), "MIT", "LICENSE"),
        ("a", "./src//deep/er/x.py", None, "MIT", "LICENSE"),
        ("a", "src/license_check.py", "", "MIT", "LICENSE"),
        ("a", "src/own.py", LICENSE_TEXTS["MPL-2.0"], "MPL-2.0", "src/own.py"),
        (
            "a",
            "src/b.py",
            "# SPDX-License-Identifier: BUSL-1.1",
            UNRECOGNISED,
            "src/b.py",
        ),
        (
            "a",
            "lib/COPYING.txt",
            LICENSE_TEXTS["GPL-3.0"],
            "GPL-3.0",
            "lib/COPYING.txt",
        ),
        ("a", "lib/LICENSE", "Ask us.", UNRECOGNISED, "lib/LICENSE"),
        ("a", "lib/sub/y.c", random_text(1), "GPL-3.0", "lib/COPYING.txt"),
        ("a", "library/z.c", random_text(2), "MIT", "LICENSE"),
        ("a", "vendor/Licence.md", None, UNRECOGNISED, "vendor/Licence.md"),
        ("a", "vendor/v.js", random_text(3), UNRECOGNISED, "vendor/Licence.md"),
        ("b", "lib/other.c", random_text(4), None, None),
        ("a", None, random_text(5), None, None),
        (None, "LICENSE", LICENSE_TEXTS["ISC"], "ISC", "LICENSE"),
        (None, "lost.py", random_text(6), None, None),
        *(
            ("a", "odd/same.txt", text, "MIT", "LICENSE")
            for text in EDGE_CASE_TEXTS * 2
        ),
    ]
    input_df = create_df(spark, FILE_SCHEMA, [(None, *row[:3]) for row in cases])
    result_df = scan_licenses(
        input_df.withColumns({"license": F.lit("clash"), "file": F.lit(1)})
    )
    origins = {True: "declared", False: "inherited"}
    assert to_multiset(
        result_df, "repo", "path", "license", "license_path", "origin"
    ) == to_multiset(
        [
            (
                repo,
                path,
                name,
                license_path,
                origins[license_path == path] if name else "none",
            )
            for repo, path, _, name, license_path in cases
        ]
    )


def test_system_license_files_are_identified_or_marked_unrecognised(spark):
    license_dir = Path("/usr/share/common-licenses")
    known = {"Apache-2.0": "Apache-2.0", "BSD": "BSD-3-Clause", "CC0-1.0": "CC0-1.0"}
    known |= {"GPL-2": "GPL-2.0", "GPL-3": "GPL-3.0", "LGPL-2.1": "LGPL-2.1"}
    known |= {"LGPL-3": "LGPL-3.0", "MPL-2.0": "MPL-2.0"}
    unknown = dict.fromkeys(
        ["Artistic", "GFDL-1.3", "GPL-1", "LGPL-2", "MPL-1.1"], UNRECOGNISED
    )
    expected = {
        file: name
        for file, name in (known | unknown).items()
        if (license_dir / file).exists()
    }
    if not expected:
        pytest.skip("this system keeps no copies of the common licences")
    input_df = create_df(
        spark,
        FILE_SCHEMA,
        [(0, f, "LICENSE", (license_dir / f).read_text()) for f in expected],
    )
    assert dict(scan_licenses(input_df).select("repo", "license").collect()) == expected


def test_tied_licenses_in_passage_or_file_are_marked_unrecognised(spark):
    templates = [
        ("A", "red green"),
        ("B", "red green"),
        ("C", "blue pink"),
        ("D", "grey teal"),
    ]
    texts = ["red green", "blue pink\ngrey teal", "blue pink"]
    input_df = create_df(
        spark, FILE_SCHEMA, [(n, "r", f"{n}.py", text) for n, text in enumerate(texts)]
    )
    rows = scan_licenses(input_df, templates).orderBy("doc_id").collect()
    assert [row.license for row in rows] == [UNRECOGNISED, UNRECOGNISED, "C"]


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(create_df(spark, FILE_SCHEMA, [])).collect() == []
