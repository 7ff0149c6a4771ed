"""Generate small tables of edge-case rows. All data, including the corrupted text, is synthetic.

Values are sampled from small pools so that ties, duplicates, cycles and collisions are common.
"""

import bz2
import gzip
import hashlib
import json
import lzma
from datetime import UTC, datetime, timedelta
from random import Random

NOW = datetime(2025, 7, 1, tzinfo=UTC)
DATASETS = ["alpha", "Alpha", "beta", "gamma/x", "délta", "eps", "zeta", "eta"]
TEXTS = [
    b"",
    b"\n",
    b"one\r\n\r\ntwo\r\r\nlast",
    b"<a> <b> <c> .\n# note\n",
    b"<a> <b> <c> .\nbad\n\n<a> <b> .",
    b"\xff\n",
]
FILE_HASHES = [hashlib.md5(text).hexdigest() for text in TEXTS] + [
    "0123",
    "1e5",
    "a",
    "ab",
    "ABCDEF",
    "x/y",
]
DIR_HASHES = [f"d{i}{i}{i}.dir" for i in range(12)] + ["broken-2.dir", "broken-4.dir"]
NAMES = [
    *(
        "a.nt",
        "a.NT.GZ",
        "a.v2.nt.gz",
        "v1.2/a.gz",
        "a..bz2",
        "b.ttl.xz",
        "b.nq.zip",
        "c.owl",
        "c.xml.bz2",
        "x.hdt",
    ),
    *(
        "größe 🧪.HDT",
        "x.hdt.gz",
        "README.txt",
        "docs/README.txt",
        "a.nt ",
        "a.nt\n",
        "old.nt/b",
        ".hidden",
        "dot.",
    ),
    *(
        "t.tar.gz",
        "p.parquet.gz",
        "db.sqlite3",
        'q,"uote".csv',
        "out",
        "out/",
        "/out//deep",
        "out/deep/f",
        "",
        "/",
    ),
]
SOURCES = [
    *(
        f"s3://vault.example/files/md5/{digest[:2]}/{digest[2:]}"
        for digest in FILE_HASHES
    ),
    *(
        "s3://vault.example//up//a.GZ",
        "s3://vault.example/",
        "s3://vault.example//",
        "s3:///key",
        "https://x/y",
        "",
    ),
]
GRAPHS = [
    None,
    None,
    "default",
    "",
    *(f"http://graph.example/{name}" for name in DATASETS[:4]),
]
LOADS = [f"load-{i}" for i in range(40)]
LOADER_STATUSES = [
    "LOAD_IN_QUEUE",
    "LOAD_IN_PROGRESS",
    "LOAD_COMPLETED",
    "LOAD_FAILED",
    "LOAD_FAILED_BADLY",
    "submitted",
]
REPOS = ["one", "one/two", "three", "no-main"]
BRANCHES = ["main", "Main", "dev", "fix", "old", "tmp", "x"]
FOLDERS = ["", "data/", "data//", "data/sub/", "data-old/", "imported/"]


def generate_tables(seed: int) -> dict[str, list]:
    rng = Random(seed)
    commits = _random_commits(rng)
    return {
        "dataset_revisions": [
            *(_random_revision(rng, i) for i in range(60)),
            _revision_with_import(60),
        ],
        "dir_listings": [(digest, _random_listing(rng)) for digest in DIR_HASHES[1:12]]
        + _malformed_listings(),
        "bucket_objects": _with_duplicates(rng, _random_bucket_objects(rng)),
        "content_blobs": _blobs(rng),
        "rdf_lines": _with_duplicates(rng, _random_rdf_lines(rng)),
        "load_candidates": [_random_candidate(rng, i) for i in range(300)],
        "ledger_writes": _with_duplicates(
            rng, [_random_ledger_write(rng, i) for i in range(200)]
        ),
        "status_polls": _with_duplicates(
            rng, [_random_poll(rng, i) for i in range(250)]
        ),
        "repo_commits": commits,
        "repo_branches": _random_branches(rng, commits),
        "repo_objects": _objects(rng, [commit[0] for commit in commits] + ["pruned"]),
        "branch_changes": _with_duplicates(
            rng, [_random_branch_change(rng, i) for i in range(200)]
        ),
    }


def _with_duplicates(rng: Random, rows: list) -> list:
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows)
    return rows


def _random_timestamp(rng: Random) -> datetime:
    return NOW - timedelta(
        seconds=rng.choice([0, 0.5, 1, 59.5, 60, 300, 301, 3600, 3600.5, 3660, 7300])
    )


def _random_lock_item(rng: Random) -> str:
    digest = rng.choice(FILE_HASHES + DIR_HASHES + ["''", "0", "null"])
    hash_fields = [
        f"hash: md5, md5: {digest}",
        f"md5: {digest}",
        f"md5: '', etag: {digest}",
        f"hash: {digest}",
    ]
    fields = [
        f"path: {json.dumps(rng.choice(NAMES), ensure_ascii=False)}",
        rng.choice(
            [
                *hash_fields,
                *hash_fields,
                f"hash: md5, checksum: {digest}",
                f"checksum: {digest}, etag: e",
                "cache: no",
            ]
        ),
        rng.choice(
            [
                "size: 1280",
                "size: 1024",
                "size: 5000000000000000",
                "size: ~",
                "remote: far",
            ]
        ),
        rng.choice(["nfiles: 1", "nfiles: 3", "push: true"]),
    ]
    return "{" + ", ".join(fields) + "}"


def _random_lock(rng: Random) -> str | None:
    if rng.random() < 0.2:
        edge_case_stages = [
            "{a: 1}",
            "{a: {outs: {}}}",
            "{a: {outs: [x]}}",
            "{a: {deps: [{md5: b}]}}",
            "[]",
            "{}",
        ]
        edge_case_stages += [
            "{a: {outs: [{path: p, size: big}]}}",
            "{a: {outs: [{path: p, nfiles: 1.5}]}}",
        ]
        return rng.choice(
            [
                None,
                "",
                "[",
                "- stages",
                "schema: '2.0'",
                *(f"stages: {stages}" for stages in edge_case_stages),
            ]
        )
    lines = ["stages: # all of them"]
    for stage in rng.sample(
        ["get", "Get", "07", "no", "make@1", "link"], rng.randint(1, 6)
    ):
        lines += [f"  {stage}:", "    cmd: |", "      outs:", "      - path: decoy"]
        for section in rng.sample(["deps", "outs", "other"], 2) + ["more"]:
            lines.append(
                f"    {section}: [{', '.join(_random_lock_item(rng) for _ in range(rng.randint(0, 5)))}]"
            )
    return rng.choice(["\n", "\r\n"]).join(lines)


def _random_revision(rng: Random, revision_id: int) -> tuple:
    dataset = rng.choice(DATASETS + [f"solo-{revision_id}"] * 3)

    def random_pin() -> str | None:
        rev = rng.choice(
            [
                "",
                "#",
                "#main",
                f"#r{rng.randrange(20)}",
                f"#r{rng.randrange(20)}",
                "#a#b",
            ]
        )
        valid_url = f"https://code.example/{rng.choice(['org', 'o#g'])}/{rng.choice([*DATASETS, 'ghost'])}{rev}"
        return rng.choice(
            [valid_url] * 8
            + [
                None,
                "",
                valid_url.replace("https", "http"),
                "https://code.example/org/",
                " " + valid_url,
            ]
        )

    url_prefix = rng.choice(
        ["https://code.example/"] * 5
        + ["http://code.example/", "git@code.example:", "git://code.example/"]
    )
    slug = rng.choice(["o/r", "o/r", "o/r.git", "o/.git", "o/r.git.git", "o"])
    url_suffixes = [
        "",
        "",
        "/",
        "/tree/v",
        "/tree/v/",
        "/blob/v/a/b",
        "/tree/",
        "/commit/0af",
        "/commit/0AF",
        "/commit/0a/x",
    ]
    repo_url = (
        url_prefix
        + slug
        + rng.choice(
            [*url_suffixes, "/releases/tag/a/b", "/tags/v", "/tags/", "/issues/4"]
        )
    )
    return (
        revision_id,
        dataset,
        f"r{revision_id % 20}",
        _random_timestamp(rng),
        f"https://code.example/org/{dataset}#r{revision_id % 20}",
        rng.choice([repo_url] * 12 + [None, "https://codeXexample/o/r"]),
        _random_lock(rng),
        rng.choice(
            [None, *([random_pin() for _ in range(count)] for count in range(5))]
        ),
        rng.choice(
            [
                None,
                [],
                *(rng.choices([*DATASETS, "ghost", "", None], k=4) for _ in range(4)),
            ]
        ),
    )


def _revision_with_import(revision_id: int) -> tuple:
    """Build the only revision of a dataset with a repository, an imported dependency and cached RDF files."""
    outs = ", ".join(
        f"{{path: {folder}a.nt, md5: {digest}}}"
        for folder, digest in zip(FOLDERS, FILE_HASHES)
    )
    lock = f"stages: {{get: {{deps: [{{path: in, repo: r, rev_lock: 0a1, update: true}}], outs: [{outs}]}}}}"
    return (
        revision_id,
        REPOS[0],
        "r0",
        NOW,
        f"https://code.example/org/{REPOS[0]}#r0",
        None,
        lock,
        None,
        None,
    )


def _random_listing(rng: Random) -> str:
    def random_entry():
        entry = {
            "relpath": rng.choice([*NAMES, "README.txt", "README.txt", None, 7]),
            "md5": rng.choice([*FILE_HASHES * 3, *DIR_HASHES, "", "0", None, 12]),
            "size": rng.choice([0, 5, 2**40, "5", 5.0, None, True]),
        }
        return rng.choice(
            [entry] * 8 + [{"md5": entry["md5"]}, {}, None, "junk", [entry], 3]
        )

    entries = [random_entry() for _ in range(rng.randint(2, 7))]
    return json.dumps(
        rng.choice([entries, {"n": 1, "files": entries}]), indent=rng.choice([None, 1])
    )


def _malformed_listings() -> list[tuple]:
    texts = [
        None,
        "",
        "[]",
        '{"files": []}',
        '[{"md5": "a"',
        '{"files": {"md5": "a"}}',
        '"[]"',
        "[{}] x",
        "[{}]]",
        "null",
    ]
    return [(f"broken-{i}.dir", text) for i, text in enumerate(texts)]


def _random_bucket_objects(rng: Random) -> list[tuple]:
    keys = [
        f"files/md5/{digest[:2]}/{digest[2:]}"
        for digest in FILE_HASHES + DIR_HASHES + ["lost", "ab.tmp"]
    ]
    keys += [
        f"{prefix}{name}"
        for prefix in ("", "tmp/", "scratch/", "/scratch/", "a/scratch/")
        for name in NAMES[::4]
    ]
    keys += [
        f"exports/{repo}/{name}"
        for repo in [*REPOS[:2], REPOS[3], "on"]
        for name in [*NAMES, "a.nt.gz"]
    ]
    staging_keys = [
        f"loads/files/md5/{digest[:2]}/{digest[2:]}{suffix}"
        for digest in FILE_HASHES
        for suffix in (".nt.gz", ".gz")
    ]
    graph_set_keys = [
        f"graph-set/x.hdt_md5-{digest}/{name}"
        for digest in FILE_HASHES
        for name in ("graph-set.json", "index")
    ]
    keys_by_bucket = {
        "vault.example": keys,
        "mirror.example": keys,
        "staging.example": staging_keys,
        "graphs.example": graph_set_keys,
    }
    return [
        (
            bucket,
            key,
            rng.choice([0, 7, 7, 7, 1280]),
            rng.choice([None, "c1", "c1", "c2"]),
            _random_timestamp(rng),
        )
        for bucket, bucket_keys in keys_by_bucket.items()
        for key in dict.fromkeys(bucket_keys)
        if rng.random() < 0.7
    ]


def _blobs(rng: Random) -> list[tuple]:
    rows = [
        (f"files/md5/{digest[:2]}/{digest[2:]}", None, text)
        for digest, text in zip(FILE_HASHES, TEXTS[:4] + [b"cut"])
    ]
    codecs = {
        "": bytes,
        ".gz": gzip.compress,
        ".BZ2": bz2.compress,
        ".xz": lzma.compress,
    }
    for text in TEXTS:
        for suffix, compress in codecs.items():
            compressed = compress(text)
            for content in (
                compressed,
                compressed + compress(b"more\n"),
                compressed[:-3],
                compressed + b"junk",
                text,
            ):
                rows.append(
                    (
                        f"stray/{len(rows)}",
                        rng.choice(["a.nt", "a.NQ", "a.nt", "a.csv"]) + suffix,
                        content,
                    )
                )
    return rows


def _random_rdf_lines(rng: Random) -> list[tuple]:
    def vocab_iri(name: str) -> str:
        return f"<http://vocab.example/{name}>"

    nodes = [f"<http://data.example/corvane-atlas/protein/{i}>" for i in range(28)]
    nodes += [
        "<rel>",
        "<http://base.example/rel>",
        "<>",
        "<1a:b>",
        "<a+b:#.é>",
        "_:b-1",
        "_:_",
        vocab_iri("type"),
    ]
    decimal_literals = [
        f'"{text}"^^{vocab_iri("decimal")}'
        for text in ("200", "500", "500.0", "499.9", "-3", "1e2", "7.", "0350.5")
    ]
    literals = [
        '""',
        '"a . # b"',
        '"x"@EN',
        '"x"@en-GB',
        '"x"@eng',
        '"300"',
        '"1"^^<rel>',
        '"\uffee"',
        '"🧪"',
        '"a\tb\r"',
    ]
    literals += [
        r'"\\n\n\"\'\t\b\f\r"',
        r'"\u00e9\U0001F9EA\uFEFF"@en',
        r'"\ud83e\uddea\UFFFFFFFF"',
        '"é🧪\ufeff"@en',
    ]
    literals += ['"<&>"^^<a&b>', r'"\\u0041"', '"' + r"long \" text" * 4000 + '"']
    objects_by_predicate = {
        "type": [
            vocab_iri("Compound"),
            vocab_iri("Protein"),
            vocab_iri("Measurement"),
            nodes[0],
            '"x"',
        ],
        "label": literals + nodes[:2],
        "mass": decimal_literals + literals[5:6],
        "potency": decimal_literals,
        "compound": nodes[:8],
        **dict.fromkeys(["target", "sameAs", "subClassOf", "interactsWith"], nodes),
    }
    edge_case_lines = [
        "",
        " \t\r",
        "# note",
        "  #",
        "x",
        " x",
        "<a> <b> .",
        '<a> <b> "\\q" .',
        "<a b> <c> <d> .",
        '"s" <p> <o> .',
    ]
    edge_case_lines += [
        "<a> _:p <c> .",
        "<a> <b> <c>",
        "<a> <b> <c> . x",
        '<a> <b> "x"@1 .',
        '<a> <b> <c> "g" .',
        "    ",
    ]
    edge_case_lines += [
        "\ufeff<a> <b> <c> .",
        "\x0b",
        "<a> <b> <c> <d> <e> .",
        "     <a>",
    ]

    def random_line() -> str:
        if rng.random() < 0.15:
            return rng.choice(edge_case_lines)
        (name,) = rng.choices(
            list(objects_by_predicate), weights=[8, 6, 4, 3, 3, 3, 1.5, 2, 8]
        )
        predicate = rng.choice([vocab_iri(name)] * 20 + ["<rel>"])
        graph = rng.choice(["", "", "", "<g>", "<http://base.example/g>", "_:g"])
        terms = [
            "",
            rng.choice(nodes),
            predicate,
            rng.choice(objects_by_predicate[name]),
            graph,
            ".",
        ]
        return rng.choice([" ", " ", "", "\t \r"]).join(terms) + rng.choice(
            ["", "", "\r", " # c . <x>"]
        )

    dumps = [
        ("alpha", 1),
        ("alpha", 1),
        ("alpha", 3),
        ("alpha", 7),
        ("beta", 2),
        ("Alpha", 1),
        ("Alpha", 3),
    ]
    rows = [
        (file_id, line_no, *dump, random_line())
        for file_id, dump in enumerate(dumps)
        for line_no in range(1, 80)
    ]
    return rows + [(20, 1, "alpha", 5, "# an empty dump"), (21, 1, "eps", 1, "bad")]


def _random_candidate(rng: Random, candidate_id: int) -> tuple:
    source = rng.choice(SOURCES)
    name = rng.choice(NAMES[:14])
    graph = rng.choice(GRAPHS)
    return (
        candidate_id,
        rng.choice(["e1", "e1", "e1", "e2", "unpolled"]),
        source,
        name,
        graph,
        None,
        "get",
        _random_timestamp(rng),
    )


def _random_ledger_write(rng: Random, write_id: int) -> tuple:
    def random_epoch_seconds() -> int | None:
        return rng.choice(
            [None, None, 0, 1740000000, 1748735999, 1748736000, 1751000000]
        )

    def random_record_count() -> int | None:
        return rng.choice([None, 0, 29, 100, 100, -3])

    return (
        write_id,
        rng.random() < 0.15,
        rng.choice(LOADS),
        rng.choice(SOURCES),
        rng.choice(GRAPHS),
        rng.choice(["ntriples", "turtle"]),
        rng.choice([*NAMES, None]),
        rng.choice([*DATASETS, None]),
        None,
        rng.choice(["queued", "running", "completed", "failed"] * 3 + LOADER_STATUSES),
        random_epoch_seconds() or 0,
        *(random_epoch_seconds() for _ in range(3)),
        *(random_record_count() for _ in range(2)),
        rng.choice([None, "", "line\nbreak"]),
        rng.choice(
            [None, {"code": None, "message": None}, {"code": "E", "message": "m"}]
        ),
    )


def _random_poll(rng: Random, poll_id: int) -> tuple:
    start_times = [
        0,
        -5,
        1740000000,
        1740000000.5,
        10**18,
        "2025-03-01T08:00:00.250Z",
        "2025-03-01T08:00:00Z",
    ]
    overall_status = {
        "status": rng.choice(LOADER_STATUSES[:2] * 4 + LOADER_STATUSES + [None, 3, ""]),
        "fullUri": rng.choice(
            [*SOURCES, "s3://staging.example/loads/files/md5/ab.nt.gz", None]
        ),
        "startTime": rng.choice(
            [*start_times, "2025-13-01T08:00:00Z", "2025-03-01", "1740000000"]
        ),
        "errorDetails": rng.choice(["", "why\n", None, {"a": 1}]),
        "errors": rng.choice(
            [None, "text", {}, {"code": 1, "message": "m"}, {"code": "E"}]
        ),
    }
    for name in (
        "totalRecords",
        "loadedRecords",
        "totalDuplicates",
        "parsingErrors",
        "insertErrors",
        "totalTimeSpent",
    ):
        overall_status[name] = rng.choice([0, 5, 2**40, None, "5", 5.5, 5.0, [1]])
    overall_status = dict(
        rng.sample(list(overall_status.items()), rng.choice([0, 9, 11, 11, 11, 11]))
    )
    valid_body = json.dumps({"payload": {"overallStatus": overall_status}})
    malformed_bodies = [
        None,
        "",
        valid_body[:-1],
        valid_body + "}",
        f"[{valid_body}]",
        '{"payload": {"overallStatus": null}}',
    ]
    malformed_bodies += [
        '{"payload": {"overallStatus": []}}',
        '{"payload": {"overallStatus": "{}"}}',
    ]
    if poll_id == 0:
        return poll_id, "silent", "load-silent", _random_timestamp(rng), None
    return (
        poll_id,
        rng.choice(["e1", "e2"]),
        rng.choice(LOADS),
        _random_timestamp(rng),
        rng.choice([valid_body] * 50 + malformed_bodies),
    )


def _random_commits(rng: Random) -> list[tuple]:
    rows = []
    for repo_index, repo in enumerate(REPOS):
        for i in range(16):
            recent_commit_ids = [
                f"c{repo_index}-{parent}" for parent in range(max(i - 4, 0), i)
            ] * 4
            candidate_parents = recent_commit_ids + [
                None,
                "pruned",
                f"c{(repo_index + 1) % len(REPOS)}-3",
            ]
            parents = rng.choices(
                candidate_parents, k=rng.choice([0, 1, 1, 1, 1, 1, 2, 2, 2, 3])
            )
            rows.append(
                (
                    f"c{repo_index}-{i}",
                    repo,
                    parents,
                    rng.choice([None, "bot"]),
                    "Edit",
                    _random_timestamp(rng),
                )
            )
    return rows


def _random_branches(rng: Random, commits: list[tuple]) -> list[tuple]:
    return [
        (
            repo,
            name,
            rng.choice(
                [commit[0] for commit in commits if commit[1] == repo][6:]
                + ["pruned", "c0-9"]
            ),
        )
        for repo in REPOS
        for name in BRANCHES
        if (repo, name) != ("no-main", "main")
    ]


def _objects(rng: Random, commit_ids: list[str]) -> list[tuple]:
    paths = list(
        dict.fromkeys(
            folder + name
            for folder in FOLDERS
            for name in [*NAMES[::2], "", "index.json"]
        )
    )
    return [
        (
            commit_id,
            path,
            rng.choice([None, "c1", "c1", "c2"]),
            rng.choice([0, 7, 7, 7]),
            _random_timestamp(rng),
            f"s3://lake.example/{rng.randrange(2000)}",
            None,
        )
        for commit_id in commit_ids
        for path in rng.sample(paths, rng.choice([0, 20, 60, 80, 90]))
    ]


def _random_branch_change(rng: Random, change_id: int) -> tuple:
    deleted = rng.random() < 0.3
    checksum_and_size = (
        (None, None)
        if deleted
        else (rng.choice([None, "c1", "c3"]), rng.choice([None, 7, 7]))
    )
    path = rng.choice(FOLDERS[:2]) + rng.choice(NAMES[:5])
    return (
        change_id,
        rng.choice([*REPOS, "ghost"]),
        rng.choice(BRANCHES[:4]),
        path,
        deleted,
        *checksum_and_size,
        _random_timestamp(rng),
    )
