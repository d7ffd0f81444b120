"""A small folder of input tables, made up for the tests: every public id, name, link and licence in it is invented."""

import os
from datetime import datetime, timezone

TABLES = {
    "dtd_registry": ("dtd_id int, dtd_domain string, dtd_label string, dtd_label_family string, dtd_label_vers string, "
                     "dtd_doctype_string string, url_definition string", [(1, "sci", "art-1", "art", "1", "art one", None)]),
    "xpath_rules": (
        "line_no bigint, jkey_group int, jkey string, transducer int, xpath_str string, dtds string, xpath_ns string",
        [
            (1, 1, "doi", 2, '/article/front/article-meta/article-id[@pub-id-type="doi"]/text()', "{1}", ""),
            (2, 1, "article_type", 2, "/article/@article-type", "{1}", ""),
            (3, 1, "article_title", 2, "/article/front/title/text()", "{1}", ""),
            (4, 1, "license_url", 7, "//permissions/license/@href", "{1}", ""),
            (5, 1, "issn_print", 2, "/article/front/issn/text()", "{1}", ""),
            (6, 1, "pub_year", 2, "/article/front/year/text()", "{1}", ""),
            (7, 2, "article_title", 2, "/article/front/short/text()", "{1}", ""),
            (8, 2, "volume", 2, "/article/front/volume/text()", "{1}", ""),
        ],
    ),
    "sci_repos": ("line_no bigint, label string, name string, repo_wikidata_id string, url string, url_dft_license string",
                  [(1, "s-a", "A", "", "urn:a", ""), (2, "s-b", "B", "", "urn:b", "urn:policy")]),
    "law_repos": ("line_no bigint, label string, name string, repo_wikidata_id string, url string, dft_license string",
                  [(1, "lex:xx", "X", "", "urn:x", " impliedLicense-XX"), (2, "lex:yy", "Y", "", "urn:y", "")]),
    "law_docs": (
        "line_no bigint, country string, doc_type string, doc_year string, doc_code string, license string, license_mode string, "
        "url_html string, url_pdf string",
        [
            (1, "xx", "law", "1990", "1", "by/4.0", "Explicit", "", ""),
            (2, "xx", "law", "1990", "2", "", "implicit", "", ""),
            (3, "yy", "act", "2000", "3", "", "implicit", "", ""),
            (4, "zz", "act", "2000", "4", "", "implicit", "", ""),
            (5, "xx", "law", "1990", "5", "impliedLicense-xx", "explicit", "", ""),
        ],
    ),
    "journal_defaults": ("line_no bigint, jou_id string, jou_dftLicense string, jou_name string", [(1, "1111-1111", "by/4.0", "J")]),
    "licence_families": (
        "line_no bigint, name string, deg_access string, deg_attribution string, deg_commercial string, deg_derivatives string, "
        "deg_sharealike string", [(1, "open", "5", "5", "5", "5", "5"), (2, "nc", "5", "5", "0", "5", "5")]),
    "licence_batches": (
        "line_no bigint, source_file string, id_label string, id_version string, name string, family string, "
        "name_of_equiv string, url string, notes string",
        [
            (1, "f", "by", "4.0", "BY", "open", None, "", ""),
            (2, "f", "by-nc", "4.0", "BY NC", "nc", None, "", ""),
            (3, "f", "implied-xx", "", "Implied XX", "", None, "", ""),
        ],
    ),
    "citation_cases": (
        "line_no bigint, local string, doc_type string, doc_year string, doc_code string, is_open string, "
        "citation_mechanism string, citation_rule string, citation_texts string, url_html string, local_comments string",
        [
            (1, "xx", "law", "1990", "1", "no", "m", "obligation", "a", "", ""),
            (2, "xx;s", "law", "1990", "1", "Yes", "m", "obligation", "b", "", ""),
            (3, "xx", "law", "1990", "2", "", "m", "obligation", "c", "", ""),
            (4, "yy", "law", "1990", "2", "yes", "m", "obligation", "d", "", ""),
        ],
    ),
    "article_funding": (
        "line_no bigint, pid string, funder_id string, funder_name string, award_id string",
        [(1, "P1", "f1 ", "Fund", ""), (2, "P3", " ", "fund ", ""), (3, "P3", "F1", "Fund", "9"), (4, "P2", "F2", "Other", ""), (5, "P2", "", None, "")],
    ),
}


def _article(title, year, issn, doi="", href="", more=""):
    link = f' href="https://c.example.org/licenses/{href}/"' if href else ""
    doi = doi and f'<article-meta><article-id pub-id-type="doi">{doi}</article-id></article-meta>'
    return (
        f'<!DOCTYPE art-1><article article-type="research-article"><front>{doi}<title>{title}</title>'
        f"<issn>{issn}</issn><year>{year}</year>{more}<permissions><license{link}>as is</license></permissions>"
        f"<abstract>On {title}</abstract></front><body><p>text</p></body></article>"
    )


FIRST = _article("T1", 2001, "1111-1111", "10/a", "by-nc/4.0")
FILES = [
    # the later fetch of P1 has the older modification time
    (1, "s-a/P1", "2024-06-02", FIRST),
    (2, "s-a/P1", "2024-06-01", _article("T1", 2001, "1111-1111", "10/a", "by/4.0", "<short>S1</short>")),
    (3, "s-a/P2", "2024-06-01", _article("T2", 2002, "2222-2222", "10/b", "by-nc/4.0")),
    (4, "s-b/P2", "2025-06-01", _article("T2", 2002, "2222-2222", more="<volume>7</volume>")),
    (5, "s-b/P3", "2025-06-01", _article("Carta al  editor", 2002, "1111-1111", "10/A", "by-nc/4.0")),
    (5, "s-b/P3", "2025-06-01", _article("Carta al  editor", 2002, "1111-1111", "10/A", "by-nc/4.0")),
    (6, "s-b/P4", "2025-06-01", ""),
    (7, "zz/P5", "2025-06-01", FIRST),
    (8, "s-a/P6", "2025-06-01", FIRST.replace("art-1", "other")),
]


def write_small_inputs(spark, root):
    for name, (schema, rows) in TABLES.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"))
    files = [
        (i, f"file:/srv/harvest/sci/{path}.xml", datetime.fromisoformat(day).replace(tzinfo=timezone.utc), len(text.encode()), text.encode())
        for i, path, day, text in FILES
    ]
    schema = "file_id bigint, path string, modified_at timestamp, length bigint, content binary"
    spark.createDataFrame(files, schema).coalesce(2).write.parquet(os.path.join(root, "article_files.parquet"))
    return root
