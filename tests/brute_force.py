"""Pure Python reference implementations of queries that SQL can't express, written for clarity over speed."""

import bz2
import gzip
import hashlib
import json
import lzma
import re
import zlib
from collections import defaultdict, namedtuple
from itertools import combinations, pairwise

import yaml

from stowline.plans.ledger_sql import LEDGER_UPSERT
from stowline.plans.rdf_sql import DISTINCT_TRIPLES
from stowline.sources import tables
from tests.support import read_rows, run_sql

File = namedtuple("File", "revision stage out_no output path hash")

FLAGS = {"true": True, "false": False}
RDF_FORMATS = {
    "nt": "ntriples",
    "nq": "nquads",
    "ttl": "turtle",
    "rdf": "rdfxml",
    "owl": "rdfxml",
}
TYPES_BY_PATTERN = {
    **{
        rf"({extensions})(\.gz|\.bz2|\.xz)?": name
        for extensions, name in [
            *(
                ("nt", "N-Triples"),
                ("ttl", "Turtle"),
                ("rdf|owl", "RDF/XML"),
                ("nq", "N-Quads"),
                ("trig", "TriG"),
            ),
            *(
                ("jsonld", "JSON-LD"),
                ("csv", "CSV"),
                ("tsv", "TSV"),
                ("json", "JSON"),
                ("xml", "XML"),
                ("txt", "Text"),
            ),
        ]
    },
    **{
        re.escape(ext): ext.upper()
        for ext in ("hdt", "zip", "tar", "tar.gz", "tar.bz2", "tar.xz", "7z")
    },
    **{
        "parquet": "Parquet",
        "(db|sqlite|sqlite3)": "SQLite",
        "bin": "Binary",
        "dat": "Data",
    },
}
IRI = r'<[^<>"\x00-\x20]*>'
NODE = rf"(?:{IRI}|_:[A-Za-z0-9_-]+)"
ESCAPE = r"\\[tbnrf\"'\\]|\\u[0-9a-fA-F]{4}|\\U[0-9a-fA-F]{8}"
LITERAL = rf'"(?:[^"\\]|{ESCAPE})*"(?:@[A-Za-z]+(?:-[A-Za-z0-9]+)*|\^\^{IRI})?'
TERMS = [f"({NODE})", f"({IRI})", f"({NODE}|{LITERAL})", f"({NODE})?"]
STATEMENT = re.compile(r"[ \t\r]*".join(["", *TERMS, r"\.", "(?:#.*)?"]), re.S)


class YamlInteger(str):
    """A YAML integer that preserves its source text."""


class TextLoader(yaml.SafeLoader):
    """YAML loader that reads every non-null scalar as a string."""


TextLoader.add_constructor(
    "tag:yaml.org,2002:int", lambda _, node: YamlInteger(node.value)
)
for tag in ("bool", "float", "timestamp"):
    TextLoader.add_constructor(f"tag:yaml.org,2002:{tag}", lambda _, node: node.value)


def parse_lock(text):
    def parse_item(fields):
        values = [fields.get(name) for name in ("md5", "hash", "checksum", "etag")]
        assert isinstance(fields["path"], str) and all(
            isinstance(value, str | None) for value in values
        )
        assert all(
            isinstance(fields.get(name), YamlInteger | None)
            for name in ("size", "nfiles")
        )
        hashes = [
            value
            for value in (values[:1] if values[1] == "md5" else values)
            if value not in (None, "", "0")
        ]
        sizes = {
            name: fields.get(name) and int(fields[name]) for name in ("size", "nfiles")
        }
        return {"path": fields["path"], "hash": hashes[0] if hashes else None, **sizes}

    def parse_items(entries):
        assert isinstance(entries, list)
        return [parse_item(fields) for fields in entries]

    try:
        stages = yaml.load(text, TextLoader).get("stages", {})
        return {
            name: {kind: parse_items(body.get(kind, [])) for kind in ("deps", "outs")}
            for name, body in stages.items()
        }
    except (yaml.YAMLError, AssertionError, AttributeError, KeyError):
        return None


def parse_listing(text):
    try:
        elements = json.loads(text)
    except (TypeError, ValueError):
        return None
    if isinstance(elements, dict):
        elements = elements.get("files")
    if not isinstance(elements, list):
        return None
    objects = [
        {k: v for k, v in element.items() if isinstance(v, str)}
        for element in elements
        if isinstance(element, dict)
    ]
    return [
        (
            entry.get("relpath", ""),
            None if entry.get("md5") in ("", "0") else entry.get("md5"),
        )
        for entry in objects
    ]


def clean(path):
    return "/".join(filter(None, path.split("/")))


def content_key(content_hash):
    return f"files/md5/{content_hash[:2]}/{content_hash[2:]}"


def content_uri(content_hash):
    return content_hash and "s3://vault.example/" + content_key(content_hash)


def is_dir(content_hash):
    return bool(content_hash) and content_hash.endswith(".dir")


def file_type(path):
    return next(
        (
            name
            for pattern, name in TYPES_BY_PATTERN.items()
            if re.search(rf"\.{pattern}\Z", path, re.I | re.A)
        ),
        "Other",
    )


def rdf_format(path):
    match = re.search(r"\.(nt|nq|ttl|rdf|owl)(\.gz|\.bz2|\.xz)?\Z", path.lower())
    return match and RDF_FORMATS[match[1]]


def size_text(size):
    units = ["B", "KB", "MB", "GB", "TB"]
    while size > 1024 and len(units) > 1:
        size, units = size / 1024, units[1:]
    return f"{size:.1f} {units[0]}"


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def decoded_lines(blob):
    """Return the blob's decompressed lines, or None if it can't be decoded."""
    content = blob["content_bytes"]
    name = (blob["file_path"] or "").lower()
    try:
        if name.endswith(".gz"):
            content = gzip.decompress(content)
        elif name.endswith((".bz2", ".xz")):
            remaining, content = content, b""
            while remaining:
                decompressor = (
                    bz2.BZ2Decompressor()
                    if name.endswith(".bz2")
                    else lzma.LZMADecompressor()
                )
                content += decompressor.decompress(remaining)
                remaining = decompressor.unused_data
                if not decompressor.eof:
                    return None
        text = content.decode()
    except (OSError, EOFError, ValueError, lzma.LZMAError, zlib.error):
        return None
    return text.removesuffix("\n").split("\n") if text else []


def resolved(term):
    return term and re.sub(
        r"\A<(?![A-Za-z][A-Za-z0-9+.-]*:)", "<http://base.example/", term
    )


def describe_term(term):
    """Return an RDF term's kind, value, language and datatype."""
    if not term.startswith('"'):
        return (
            ("uri", term[1:-1], None, None)
            if term[0] == "<"
            else ("bnode", term[2:], None, None)
        )

    def unescape(match):
        if len(match[1]) == 1:
            return dict(zip("tbnrf", "\t\b\n\r\f")).get(match[1], match[1])
        code_point = int(match[1][1:], 16)
        return (
            "\ufffd"
            if 0xD800 <= code_point <= 0xDFFF or code_point > 0x10FFFF
            else chr(code_point)
        )

    text, language, datatype = re.fullmatch(
        r'"(.*)"(?:@(.*)|\^\^<(.*)>)?', term, re.S
    ).groups()
    return "literal", re.sub(r"\\(u.{4}|U.{8}|.)", unescape, text), language, datatype


class BruteForce:
    """Reference queries: each public method produces the expected rows for the query of the same name."""

    def __init__(self, data_dir):
        self._data_dir = data_dir
        revisions = read_rows(data_dir, tables.DATASET_REVISIONS)
        self._revisions = sorted(
            revisions,
            key=lambda revision: (revision["committed_at"], revision["revision_id"]),
        )
        self._listings = {
            r["dir_hash"]: parse_listing(r["listing_json"])
            for r in read_rows(data_dir, tables.DIR_LISTINGS)
        }
        self._objects = {
            (r["bucket_name"], r["object_key"]): r
            for r in read_rows(data_dir, tables.BUCKET_OBJECTS)
        }
        self._blobs = {
            row["object_key"]: row for row in read_rows(data_dir, tables.CONTENT_BLOBS)
        }
        self._jobs = run_sql(data_dir, LEDGER_UPSERT).to_pylist()
        self._faults, self._reached = [], set()
        for revision in self._revisions:
            revision["lock"] = parse_lock(revision["lock_text"])
            revision["files"] = [
                File(revision, stage, idx, output, *entry)
                for stage, idx, output in self._outputs(revision)
                for entry in self._walk(
                    revision, stage, output["path"], output["hash"], []
                )
            ]
        self._readable = [
            revision for revision in self._revisions if revision["lock"] is not None
        ]
        self._files = [
            file for revision in self._revisions for file in revision["files"]
        ]
        self._latest = {revision["dataset"]: revision for revision in self._revisions}

    @staticmethod
    def _outputs(revision, kind="outs"):
        return [
            (stage, idx, item)
            for stage, body in (revision["lock"] or {}).items()
            for idx, item in enumerate(body[kind])
        ]

    def _walk(self, revision, stage, path, content_hash, ancestors):
        self._reached.add(content_hash and content_key(content_hash))
        if content_hash is None:
            error = "no_hash"
        elif not is_dir(content_hash):
            return [(clean(path), content_hash)]
        elif content_hash in ancestors:
            error = "cycle"
        elif self._listings.get(content_hash) is None:
            error = (
                "unreadable_listing" if content_hash in self._listings else "no_listing"
            )
        else:
            return [
                file
                for relpath, child_hash in self._listings[content_hash]
                for file in self._walk(
                    revision,
                    stage,
                    f"{path}/{relpath}",
                    child_hash,
                    [*ancestors, content_hash],
                )
            ]
        self._faults.append(
            (revision["revision_id"], stage, clean(path), content_hash, error)
        )
        return []

    def _stored(self, content_hash, bucket="vault.example"):
        return self._objects.get((bucket, content_key(content_hash)), {}).get(
            "size_bytes"
        )

    def _size(self, file):
        if self._stored(file.hash) is not None:
            return self._stored(file.hash)
        if is_dir(file.output["hash"]):
            return file.output["size"] if file.output["nfiles"] == 1 else None
        return file.output["size"] or 0

    def dataset_manifest(self):
        for file in self._files:
            stage_key = (
                file.revision["revision_id"],
                file.revision["dataset_ref"],
                file.stage,
            )
            yield *stage_key, file.path, file_type(file.path), file.hash, self._size(
                file
            ), content_uri(file.hash)

    def manifest_summary(self):
        for revision in self._readable:
            size = sum(self._size(file) or 0 for file in revision["files"])
            stats = (
                len(revision["files"]),
                size,
                size_text(size),
                len(revision["lock"]),
            )
            yield revision["revision_id"], revision["dataset_ref"], *stats

    def manifest_errors(self):
        lock_errors = [
            (r["revision_id"], None, None, None, "unreadable_lock")
            for r in self._revisions
            if r["lock"] is None
        ]
        return self._faults + lock_errors

    def manifest_checksum_verify(self):
        for dataset, revision in self._latest.items():
            for path, content_hash in {
                (file.path, file.hash) for file in revision["files"]
            }:
                blob = self._blobs.get(content_key(content_hash))
                actual_hash = blob and hashlib.md5(blob["content_bytes"]).hexdigest()
                status = {None: "missing", content_hash.lower(): "ok"}.get(
                    actual_hash, "failed"
                )
                yield dataset, path, content_hash, actual_hash, status

    def manifest_revision_diff(self):
        def get_hashes_by_path(revision):
            return {
                path: min(f.hash for f in files)
                for path, files in group_by(revision["files"], lambda f: f.path).items()
            }

        for revisions in group_by(
            self._readable, lambda revision: revision["dataset"]
        ).values():
            for previous, current in pairwise(revisions):
                old = get_hashes_by_path(previous)
                new = get_hashes_by_path(current)
                for path in old | new:
                    if old.get(path) != new.get(path):
                        kind = (
                            "added"
                            if path not in old
                            else "removed" if path not in new else "changed"
                        )
                        yield current["revision_id"], path, previous[
                            "revision_id"
                        ], kind, old.get(path), new.get(path)

    def directory_totals_audit(self):
        for revision in self._readable:
            for stage, idx, output in self._outputs(revision):
                if is_dir(output["hash"]):
                    sizes = [
                        self._stored(file.hash)
                        for file in revision["files"]
                        if file.output is output
                    ]
                    n_missing = sizes.count(None)
                    total = sum(filter(None, sizes))
                    totals_match = (
                        not n_missing
                        and output["nfiles"] in (None, len(sizes))
                        and output["size"] in (None, total)
                    )
                    declared = (output["nfiles"], output["size"])
                    yield revision["revision_id"], stage, idx, *declared, len(
                        sizes
                    ), n_missing, total, totals_match

    def graph_set_register(self):
        def build_set_name(file):
            return (
                re.sub("[^A-Za-z0-9._-]", "_", file.path.split("/")[-1])
                + "_md5-"
                + file.hash
            )

        for name, files in group_by(
            (f for f in self._files if f.path.lower().endswith(".hdt")), build_set_name
        ).items():
            reused = (
                "graphs.example",
                f"graph-set/{name}/graph-set.json",
            ) in self._objects
            yield name, min(file.path for file in files), len(
                {file.revision["revision_id"] for file in files}
            ), reused

    def lock_outputs(self):
        for revision in self._readable:
            for stage, idx, item in self._outputs(revision):
                metadata = (
                    item["hash"],
                    is_dir(item["hash"]),
                    item["size"],
                    item["nfiles"],
                    content_uri(item["hash"]),
                )
                yield revision["revision_id"], stage, idx, item["path"], *metadata

    def lock_inputs(self):
        for revision in self._readable:
            for stage, idx, item in self._outputs(revision, "deps"):
                fields = yaml.load(revision["lock_text"], TextLoader)["stages"][stage][
                    "deps"
                ][idx]
                origin = (
                    fields.get(name) for name in ("repo", "rev", "rev_lock", "url")
                )
                yield revision[
                    "revision_id"
                ], stage, idx, *item.values(), *origin, FLAGS.get(fields.get("update"))

    def lock_stages(self):
        for revision in self._readable:
            for stage, body in (
                yaml.load(revision["lock_text"], TextLoader).get("stages", {}).items()
            ):
                outputs = body.get("outs", [])
                n_unstored = sum(
                    bool({output.get("cache"), output.get("push")} & {"false", "no"})
                    for output in outputs
                )
                remotes = sorted(
                    {output["remote"] for output in outputs if "remote" in output}
                )
                run_config = (
                    body.get("cmd"),
                    body.get("wdir"),
                    body.get("frozen") == "true",
                )
                yield revision["revision_id"], stage, *run_config, n_unstored, remotes

    def stage_lineage_edges(self):
        return {
            (revision["revision_id"], stage, dep["path"], out["path"])
            for revision in self._readable
            for stage, body in revision["lock"].items()
            for dep in body["deps"]
            for out in body["outs"]
        }

    def stage_rerun_set(self):
        for revision in self._readable:
            frontier, consumers = set(), defaultdict(set)
            for consumer, _, dep in self._outputs(revision, "deps"):
                for producer, _, out in self._outputs(revision):
                    same_path = clean(dep["path"]) == clean(out["path"])
                    if consumer != producer and (
                        same_path
                        or clean(dep["path"]).startswith(clean(out["path"]) + "/")
                    ):
                        consumers[producer].add(consumer)
                        if (
                            same_path
                            and dep["hash"]
                            and out["hash"]
                            and dep["hash"] != out["hash"]
                        ):
                            frontier.add(consumer)
            visited, distance = set(), 0
            while frontier:
                yield from (
                    (revision["revision_id"], stage, distance) for stage in frontier
                )
                visited |= frontier
                frontier, distance = {
                    consumer for stage in frontier for consumer in consumers[stage]
                } - visited, distance + 1

    def output_provenance(self):
        for dataset, revision in self._latest.items():
            producers, external_deps, provenance = (
                defaultdict(set),
                defaultdict(list),
                defaultdict(list),
            )
            for consumer, _, dep in self._outputs(revision, "deps"):
                dep_producers = {
                    producer
                    for producer, _, out in self._outputs(revision)
                    if producer != consumer
                    and (clean(dep["path"]) + "/").startswith(clean(out["path"]) + "/")
                }
                producers[consumer] |= dep_producers
                external_deps[consumer] += [] if dep_producers else [dep]
            for start_stage, _, out in self._outputs(revision):
                frontier, visited, distance = {start_stage}, set(), 0
                while frontier:
                    for dep in (
                        dep for stage in frontier for dep in external_deps[stage]
                    ):
                        provenance[out["path"], dep["path"]].append(
                            (dep["hash"], distance)
                        )
                    visited |= frontier
                    frontier, distance = {
                        producer for stage in frontier for producer in producers[stage]
                    } - visited, distance + 1
            for paths, sources in provenance.items():
                hashes, distances = zip(*sources, strict=True)
                yield dataset, *paths, min(filter(None, hashes), default=None), min(
                    distances
                )

    def dataset_graph_load(self):
        first_paths = {}
        for dataset, revision in self._latest.items():
            for path, content_hash in sorted(
                {(file.path, file.hash) for file in revision["files"]}
            ):
                blob = self._blobs.get(content_key(content_hash))
                if blob and rdf_format(path) in ("ntriples", "nquads"):
                    lines = decoded_lines(blob | {"file_path": path}) or []
                    matches = [
                        STATEMENT.fullmatch(line)
                        for line in lines
                        if line.lstrip(" \t\r")[:1] not in ("", "#")
                    ]
                    for match in matches if all(matches) else []:
                        *triple, graph = map(resolved, match.groups())
                        first_paths.setdefault(
                            (
                                dataset,
                                graph or f"<http://graph.example/{dataset}>",
                                *triple,
                            ),
                            path,
                        )
        return [(*statement, path) for statement, path in first_paths.items()]

    def dataset_publish(self):
        branches = read_rows(self._data_dir, tables.REPO_BRANCHES)
        heads = {
            branch["repo"]: branch["commit_id"]
            for branch in branches
            if branch["branch_name"] == "main"
        }
        trees = group_by(
            read_rows(self._data_dir, tables.REPO_OBJECTS), lambda row: row["commit_id"]
        )
        for dataset, revision in self._latest.items():
            min_hashes = dict(
                sorted(
                    ((file.path, file.hash) for file in revision["files"] if file.path),
                    reverse=True,
                )
            )
            entries = {
                path: (content_hash, self._stored(content_hash))
                for path, content_hash in min_hashes.items()
            }
            new = {
                path: entry for path, entry in entries.items() if entry[1] is not None
            }
            old = {
                row["object_path"]: (row["checksum"], row["size_bytes"])
                for row in trees[heads.get(dataset)]
            }
            for path, entry in (old | new).items() if new else ():
                kind = (
                    "added"
                    if path not in old
                    else "unchanged" if old[path] == entry else "changed"
                )
                yield dataset, path, *entry, kind if path in new else "kept", revision[
                    "rev"
                ]

    def missing_objects(self):
        for content_hash, files in group_by(
            self._files, lambda file: file.hash
        ).items():
            if self._stored(content_hash) is None:
                counts = (
                    len({file.revision[name] for file in files})
                    for name in ("revision_id", "dataset")
                )
                in_mirror = self._stored(content_hash, "mirror.example") is not None
                yield content_hash, *counts, min(file.path for file in files), in_mirror

    def orphan_objects(self):
        for (bucket, key), row in self._objects.items():
            if (
                bucket == "vault.example"
                and key.startswith("files/md5/")
                and key not in self._reached
            ):
                yield key, row["size_bytes"], row["modified_at"]

    def storage_sharing(self):
        stored_files = [
            file for file in self._files if self._stored(file.hash) is not None
        ]
        datasets_by_hash = {
            h: {f.revision["dataset"] for f in files}
            for h, files in group_by(stored_files, lambda f: f.hash).items()
        }
        for dataset, files in group_by(
            stored_files, lambda file: file.revision["dataset"]
        ).items():
            hashes = {file.hash for file in files}
            exclusive_bytes = sum(
                self._stored(h) for h in hashes if datasets_by_hash[h] == {dataset}
            )
            yield dataset, sum(self._stored(f.hash) for f in files), len(hashes), sum(
                map(self._stored, hashes)
            ), exclusive_bytes

    def similar_datasets(self):
        hashes = {
            dataset: {file.hash for file in revision["files"]}
            for dataset, revision in self._latest.items()
        }
        for left, right in combinations(sorted(filter(hashes.get, hashes)), 2):
            similarity = len(hashes[left] & hashes[right]) / len(
                hashes[left] | hashes[right]
            )
            if similarity >= 0.6:
                yield left, right, similarity

    def manifest_load_backlog(self):
        completed = {
            job["job_key"] for job in self._jobs if job["status"] == "completed"
        }
        for dataset, revision in self._latest.items():
            graph = f"http://graph.example/{dataset}"
            for uri, files in group_by(
                (f for f in revision["files"] if rdf_format(f.path)),
                lambda f: content_uri(f.hash),
            ).items():
                path = min(file.path for file in files)
                needs_staging = any(
                    path.lower().endswith(ext) and not uri.lower().endswith(ext)
                    for ext in (".gz", ".bz2")
                )
                if f"{uri}|{graph}" not in completed:
                    yield dataset, uri, graph, path, rdf_format(path), needs_staging

    def rdf_load_coverage(self):
        jobs = group_by(self._jobs, lambda job: job["source_uri"])
        for dataset, revision in self._latest.items():
            counts = [0, 0, 0, 0]
            for content_hash in {
                file.hash for file in revision["files"] if rdf_format(file.path)
            }:
                statuses = {job["status"] for job in jobs[content_uri(content_hash)]}
                counts[
                    [
                        "completed" in statuses,
                        "failed" in statuses,
                        bool(statuses),
                        True,
                    ].index(True)
                ] += 1
            if any(counts):
                yield dataset, sum(counts), *counts

    def revision_stream_catalog(self):
        for dataset, revision in {
            revision["dataset"]: revision for revision in self._readable
        }.items():
            for stage, idx, item in self._outputs(revision):
                yield dataset, stage, idx, revision["revision_id"], item["path"], item[
                    "hash"
                ]

    def compressed_object_scan(self):
        for key, blob in self._blobs.items():
            yield from (
                (key, line_no, line.removesuffix("\r"))
                for line_no, line in enumerate(decoded_lines(blob) or [], 1)
            )

    def stored_rdf_validate(self):
        for key, blob in self._blobs.items():
            if rdf_format(blob["file_path"] or "") not in ("ntriples", "nquads"):
                continue
            if (lines := decoded_lines(blob)) is None:
                yield key, "undecodable", None, None, None
                continue
            data_lines = {
                line_no: line
                for line_no, line in enumerate(lines, 1)
                if line.lstrip(" \t\r")[:1] not in ("", "#")
            }
            invalid_lines = [
                line_no
                for line_no, line in data_lines.items()
                if not STATEMENT.fullmatch(line)
            ]
            status = "invalid" if invalid_lines else "valid" if data_lines else "empty"
            yield key, status, len(data_lines) - len(invalid_lines), len(
                invalid_lines
            ), min(invalid_lines, default=None)

    def _triples(self):
        return [
            tuple(row.values())
            for row in run_sql(self._data_dir, DISTINCT_TRIPLES).to_pylist()
        ]

    def sparql_select_export(self):
        triples = self._triples()
        rdf_types = (
            "<http://vocab.example/Compound>",
            "<http://vocab.example/Measurement>",
        )
        subjects = {
            subj
            for subj, pred, obj in triples
            if pred == "<http://vocab.example/type>" and obj in rdf_types
        }
        return [
            (*describe_term(subj)[:2], pred[1:-1], *describe_term(obj))
            for subj, pred, obj in triples
            if subj in subjects
        ]
