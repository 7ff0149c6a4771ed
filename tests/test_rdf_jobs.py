"""Tests for the jobs that build, merge and query triple stores, and sort text files."""

import bz2
import csv
import gzip
import io
import json
import re
from random import Random
from xml.etree import ElementTree

import pytest
from pyspark.sql.functions import col, concat, count, lit

from stowline.jobs import graph_loading, rdf
from stowline.operators import patterns
from stowline.plans import graph_queries
from stowline.plans import rdf as rdf_plans
from stowline.sources.ntriples import TRIPLE
from stowline.sources.tables import CONTENT_BLOBS
from stowline.storage.locations import Location
from stowline.storage.saved_tables import SavedTables
from stowline.storage.statement_tables import read_bad_lines
from stowline.storage.triple_store import TripleStore
from tests.support import (
    assert_same_rows,
    create_df,
    read_output_lines,
    pieces,
    scanned,
    write_tables,
)

BASE_IRI = "x:"
TRIPLES_SCHEMA = "subj string, pred string, obj string"
SAMPLE_TRIPLES = [
    ("<x:a>", "<x:p>", "<x:b>"),
    ("<x:b>", "<x:p>", "_:c"),
    ("_:c", "<x:q>", r'"<\"1\"\r\n,&"@en'),
]


def statements(spark, triples):
    return create_df(spark, TRIPLES_SCHEMA, triples)


@pytest.fixture(scope="module")
def store_path(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("store")
    (base_dir / "in.nt").write_text(
        "\n".join(
            [
                *(" ".join(triple) + " ." for triple in SAMPLE_TRIPLES),
                "<a> <p> <b> <g> .",
                "bad",
            ]
        )
    )
    rdf.build_store(
        spark, str(base_dir / "in.nt"), str(base_dir / "store"), base_iri=BASE_IRI
    )
    return str(base_dir / "store")


def test_store_has_header_sorted_triples_and_quarantine(spark, store_path):
    store = TripleStore.open(spark, store_path)
    assert_same_rows(store.header, [(0, BASE_IRI, 3, 3, 2, 3, 2)])
    assert [row[1:] for row in store.triples.collect()] == [
        (1, 1, 2),
        (2, 2, 3),
        (3, 1, 1),
    ]
    assert_same_rows(store.decoded().select(*TRIPLE), SAMPLE_TRIPLES)
    assert_same_rows(
        read_bad_lines(SavedTables(spark, store_path)).select("line_text"), [("bad",)]
    )


def test_build_store_rejects_input_without_statements(spark, tmp_path):
    (tmp_path / "in.nt").write_text("# nothing\nbad\n")
    with pytest.raises(ValueError, match="no statement"):
        rdf.build_store(
            spark, str(tmp_path / "in.nt"), str(tmp_path / "store"), base_iri=BASE_IRI
        )
    with pytest.raises(FileNotFoundError):
        TripleStore.open(spark, str(tmp_path / "store"))


def test_interrupted_merge_does_not_create_store(
    spark, store_path, tmp_path, stop_before_commit
):
    with stop_before_commit():
        rdf.merge_stores(spark, [store_path], str(tmp_path))
    with pytest.raises(FileNotFoundError):
        TripleStore.open(spark, str(tmp_path))


def test_merge_stores_combines_and_deduplicates_triples(spark, store_path, tmp_path):
    extra_triple = ("_:c", "<x:a>", "<x:a>")
    rdf.encode_store(
        statements(spark, [SAMPLE_TRIPLES[0], extra_triple]),
        str(tmp_path / "other"),
        base_iri=BASE_IRI,
    )
    merged = rdf.merge_stores(
        spark,
        [store_path, str(tmp_path / "other"), store_path],
        str(tmp_path / "merged"),
    )
    expected = [
        (*SAMPLE_TRIPLES[0], 3),
        (*SAMPLE_TRIPLES[1], 2),
        (*SAMPLE_TRIPLES[2], 2),
        (*extra_triple, 1),
    ]
    assert_same_rows(merged.decoded().select(*TRIPLE, "store_count"), expected)
    assert_same_rows(merged.header, [(0, BASE_IRI, 4, 3, 3, 4, 3)])


def test_merge_stores_rejects_empty_input_list(spark, tmp_path):
    with pytest.raises(ValueError):
        rdf.merge_stores(spark, [], str(tmp_path))


def test_encoded_store_matches_bound_terms(spark, store_path):
    store = TripleStore.open(spark, store_path)
    assert_same_rows(store.match(pred="<x:p>", obj="_:c"), SAMPLE_TRIPLES[1:2])
    assert store.match(obj="<x:a>").isEmpty()


def test_pattern_operators(spark):
    graph = patterns.StatementTable(
        statements(spark, [*SAMPLE_TRIPLES, *SAMPLE_TRIPLES, ("_:c", "<x:p>", "_:c")])
    )
    assert_same_rows(
        patterns.match_patterns(graph, ("?x", "?p", "?x")), [("_:c", "<x:p>")]
    )
    assert_same_rows(
        patterns.match_transitive_path(graph, ("<x:a>", "<x:p>", "?y")),
        [("<x:b>",), ("_:c",)],
    )
    with pytest.raises(ValueError, match="no variable in common"):
        patterns.match_patterns(graph, ("?a", "<x:p>", "?b"), ("?c", "<x:p>", "?d"))


def test_every_result_file_is_a_complete_document(spark, tmp_path, many_partitions):
    def query(graph):
        counts = (
            patterns.match_patterns(graph, ("?s", "<x:q>", "?o"))
            .groupBy("s")
            .agg(count("*").alias("n"))
        )
        return patterns.join_optional(
            patterns.match_patterns(graph, ("?s", "?p", "?o")).drop("p"), counts
        )

    extra_triples = [(f"<x:{i}>", "<x:p>", "<x:a&b>") for i in range(40)]
    graph = patterns.StatementTable(statements(spark, SAMPLE_TRIPLES + extra_triples))
    rdf.run_query(
        spark, graph, str(tmp_path), query=query, formats=["json", "csv", "tsv", "xml"]
    )
    literal_text, xsd_integer = '<"1"\r\n,&', "http://www.w3.org/2001/XMLSchema#integer"

    documents = [json.loads(part) for part in pieces(tmp_path / "json")]
    bindings = [
        binding for document in documents for binding in document["results"]["bindings"]
    ]
    assert (
        len(documents) > 1
        and len(bindings) == 43
        and documents[0]["head"] == {"vars": ["s", "o", "n"]}
    )
    assert {
        "s": {"type": "uri", "value": "x:b"},
        "o": {"type": "bnode", "value": "c"},
    } in bindings
    assert {
        "s": {"type": "bnode", "value": "c"},
        "o": {"type": "literal", "value": literal_text, "xml:lang": "en"},
        "n": {"type": "literal", "value": "1", "datatype": xsd_integer},
    } in bindings

    rows = [
        row
        for part in pieces(tmp_path / "csv")
        for row in csv.DictReader(io.StringIO(part, newline=""))
    ]
    assert len(rows) == 43 and {"s": "_:c", "o": literal_text, "n": "1"} in rows

    assert all(part.startswith("?s\t?o\t?n\n") for part in pieces(tmp_path / "tsv"))
    assert {
        "<x:a>\t<x:b>\t",
        f'_:c\t{SAMPLE_TRIPLES[2][2]}\t"1"^^<{xsd_integer}>',
    } <= set(read_output_lines(tmp_path / "tsv"))

    roots = [ElementTree.fromstring(part) for part in pieces(tmp_path / "xml")]
    assert sum(len(root.findall(".//{*}result")) for root in roots) == 43
    assert {
        literal.text for root in roots for literal in root.findall(".//{*}literal")
    } == {literal_text, "1"}


def test_sql_query_over_scanned_statements(spark, tmp_path):
    lines = create_df(
        spark,
        "file_id bigint, line_no bigint, line_text string",
        [(1, 1, "<a> <p> <b> ."), (1, 2, "bad")],
    )
    store_dir = str(tmp_path / "scanned")
    rdf.scan_statements(lines, store_dir, base_iri=BASE_IRI)
    assert_same_rows(read_bad_lines(SavedTables(spark, store_dir)), [(1, 2, "bad")])
    assert_same_rows(
        rdf.run_query(spark, store_dir, str(tmp_path)).rows, SAMPLE_TRIPLES[:1]
    )
    rdf.run_query(
        spark,
        store_dir,
        str(tmp_path),
        query="SELECT subj FROM {triples} WHERE obj = subj",
    )
    assert list(map(json.loads, pieces(tmp_path / "json"))) == [
        {"head": {"vars": ["subj"]}, "results": {"bindings": []}}
    ]


def test_unknown_store_and_format_are_rejected(spark, store_path, tmp_path):
    with pytest.raises(FileNotFoundError):
        rdf.run_query(spark, str(tmp_path / "nowhere"), str(tmp_path))
    with pytest.raises(ValueError, match="format"):
        rdf.run_query(spark, store_path, str(tmp_path), formats="html")


def test_sort_preserves_all_lines_and_backs_up_original(spark, tmp_path):
    sample_lines = [
        "",
        " a",
        "B",
        "a",
        "a\r",
        "a\tb",
        "\ufeffmarked",
        "\uffee",
        "🧪",
        "same",
        "same",
        "same",
    ]
    lines = ["\ufefffirst", *Random(0).choices(sample_lines, k=500)]
    path = tmp_path / "text"
    path.write_bytes("\n".join(lines).encode())
    rdf.sort_text(spark, str(path))
    assert read_output_lines(path) == sorted(lines, key=str.encode)
    (backup_path,) = tmp_path.glob("text.replaced-*")
    assert backup_path.read_bytes() == "\n".join(lines).encode()
    rdf.sort_text(spark, str(path))
    assert read_output_lines(path) == sorted(lines, key=str.encode)


def test_jobs_reject_hidden_input_files_but_ignore_marker_files(spark, tmp_path):
    input_dir = tmp_path / "50% a+b"
    (input_dir / ".old").mkdir(parents=True)
    for name in ("a.nt", "_c.nt", ".old/d.nt", "_SUCCESS", ".gone.nt.crc"):
        (input_dir / name).write_text(f"<s> <p> <{name}> .\n")
    (input_dir / "e.nt.gz").write_bytes(gzip.compress(b"<s> <p> <e> ."))
    (input_dir / "marked").write_text("\ufeffz\nz\n")
    with pytest.raises(ValueError, match=r"^1 input file.*/_c\.nt$"):
        rdf.build_store(
            spark,
            f"{input_dir}/*.{{nt,gz}}",
            str(tmp_path / "store"),
            base_iri=BASE_IRI,
        )
    with pytest.raises(ValueError, match=r"^2 input file.*/\.old/d\.nt, .*/_c\.nt$"):
        rdf.sort_text(spark, str(input_dir))
    assert list(tmp_path.iterdir()) == [input_dir]
    for name in ("_c.nt", ".old"):
        (input_dir / name).rename(input_dir / name[1:])
    rdf.sort_text(spark, str(input_dir))
    expected = [f"<s> <p> <{name}> ." for name in (".old/d.nt", "_c.nt", "a.nt", "e")]
    assert read_output_lines(input_dir) == [*expected, "z", "\ufeffz"]


def test_sort_does_not_replace_input_when_a_file_is_added_concurrently(
    spark, tmp_path, monkeypatch
):
    input_dir = tmp_path / "text"
    write_lines = rdf.write_lines
    input_dir.mkdir()
    (input_dir / "early").write_text("b\na\n")

    def add_file_then_write(*args, **kwargs):
        (input_dir / "late").write_text("c\n")
        write_lines(*args, **kwargs)

    monkeypatch.setattr(rdf, "write_lines", add_file_then_write)
    with pytest.raises(ValueError, match="changed.*/late"):
        rdf.sort_text(spark, str(input_dir))
    assert {path.name for path in input_dir.iterdir()} == {"early", "late"}


def test_index_enables_data_skipping(spark, tmp_path, configure):
    configure({"parquet.block.size": "4096"})
    terms = (
        concat(lit("<x:"), col("id") % cardinality, lit(">"))
        for cardinality in (5003, 41, 997)
    )
    unindexed = rdf.encode_store(
        spark.range(60_000).select(*terms).toDF(*TRIPLE),
        str(tmp_path),
        base_iri=BASE_IRI,
    )
    rdf.index_store(spark, str(tmp_path))
    indexed = TripleStore.open(spark, str(tmp_path))
    configure({"spark.sql.adaptive.enabled": "false"})
    for bound_terms in (
        {"pred": "<x:7>"},
        {"obj": "<x:500>"},
        {"pred": "<x:7>", "obj": "<x:500>"},
    ):
        expected, unindexed_rows_read = scanned(
            unindexed.match_ids(**bound_terms), "obj_id"
        )
        actual, indexed_rows_read = scanned(indexed.match_ids(**bound_terms), "obj_id")
        assert_same_rows(actual, expected)
        assert 0 < len(actual) <= indexed_rows_read < min(6000, unindexed_rows_read / 5)
    assert_same_rows(indexed.match(subj="<x:3>", obj="<x:3>"), [("<x:3>",) * 3])


def test_index_is_reused_only_if_committed_and_triples_are_unchanged(
    spark, tmp_path, stop_before_commit
):
    path = str(tmp_path)
    rdf.encode_store(statements(spark, SAMPLE_TRIPLES), path, base_iri=BASE_IRI)
    with stop_before_commit():
        rdf.index_store(spark, path)
    assert rdf.index_store(spark, path).figures == {"reused": False}
    rdf.encode_store(
        statements(spark, SAMPLE_TRIPLES[::-1] * 2), path, base_iri=BASE_IRI
    )
    assert rdf.index_store(spark, path).figures == {"reused": True}
    assert not rdf.encode_store(
        statements(spark, SAMPLE_TRIPLES[1:]), path, base_iri=BASE_IRI
    ).index
    assert rdf.index_store(spark, path).rows.count() == 2


@pytest.mark.parametrize(
    ("compression", "ending", "inflate"),
    [
        ("gzip", "gz", gzip.decompress),
        ("bzip2", "bz2", bz2.decompress),
        ("none", "txt", bytes),
    ],
)
def test_export_writes_each_triple_once(
    spark, store_path, tmp_path, compression, ending, inflate
):
    rdf.export_store(spark, store_path, str(tmp_path / "out"), compression=compression)
    text = b"".join(
        inflate(path.read_bytes()) for path in tmp_path.glob(f"out/part-*.{ending}")
    ).decode()
    assert sorted(text.splitlines(keepends=True)) == sorted(
        " ".join(triple) + " .\n" for triple in SAMPLE_TRIPLES
    )


def test_export_rejects_missing_store_and_unsupported_compression(
    spark, store_path, tmp_path
):
    with pytest.raises(FileNotFoundError):
        rdf.export_store(spark, str(tmp_path), str(tmp_path / "out"))
    with pytest.raises(ValueError):
        rdf.export_store(spark, store_path, str(tmp_path / "out"), compression="xz")
    assert not list(tmp_path.iterdir())


def test_sort_interrupted_between_renames_can_be_retried(spark, tmp_path, monkeypatch):
    path = tmp_path / "text"
    original_rename = Location.rename
    path.write_text("b\na\n")

    def fail_on_final_rename(source, target):
        if str(target) == str(path):
            raise InterruptedError
        original_rename(source, target)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "rename", fail_on_final_rename)
        rdf.sort_text(spark, str(path))
    assert not path.exists()
    rdf.sort_text(spark, str(path))
    assert read_output_lines(path) == ["a", "b"]


def test_non_rdf_term_strings_are_serialized_as_literals(spark, tmp_path):
    query = "SELECT subj, 'hello' AS x, '<b>old</b>' AS y FROM {triples}"
    graph = patterns.StatementTable(statements(spark, SAMPLE_TRIPLES[:1]))
    rdf.run_query(spark, graph, str(tmp_path), query=query, formats=["json", "tsv"])
    (binding,) = (
        row
        for part in pieces(tmp_path / "json")
        for row in json.loads(part)["results"]["bindings"]
    )
    assert binding["x"] == {"type": "literal", "value": "hello"}
    assert '<x:a>\t"hello"\t"<b>old</b>"' in read_output_lines(tmp_path / "tsv")


def test_later_optional_match_binds_unbound_variable(spark):
    triples = [(node, "<is>", "<thing>") for node in "abc"]
    triples += [("a", "<label>", "1"), ("a", "<alt>", "2"), ("b", "<alt>", "3")]
    graph = patterns.StatementTable(statements(spark, triples))
    subjects = patterns.match_patterns(graph, ("?x", "<is>", "<thing>"))
    labelled = patterns.join_optional(
        subjects, patterns.match_patterns(graph, ("?x", "<label>", "?name"))
    )
    alt_labels = patterns.match_patterns(graph, ("?x", "<alt>", "?name"))
    assert_same_rows(
        patterns.join_optional(labelled, alt_labels),
        [("a", "1"), ("b", "3"), ("c", None)],
    )
    assert_same_rows(patterns.filter_exists(labelled, alt_labels), [("b", None)])
    assert_same_rows(patterns.filter_not_exists(alt_labels, labelled), [("a", "2")])


def test_load_graphs_isolates_failures_and_loads_each_file_once(
    spark, tmp_path, stop_before_commit
):
    contents = {"aa": b"<s> <p> <o> .\n<s> <p> <o> <g> .", "bb": b"<s> <p> <b> .\nbad"}
    blobs = create_df(
        spark,
        CONTENT_BLOBS,
        [(f"files/md5/{key}/", None, content) for key, content in contents.items()],
    )
    file_rows = [
        ("d", name, name[0] * 2)
        for name in ("a.nq", "a.nq.gz", "a.csv", "b.nt", "c.nt")
    ]
    files = create_df(
        spark, "dataset string, file_path string, file_hash string", file_rows
    )

    def load(**options):
        return graph_loading.load_graphs(
            files, blobs, str(tmp_path), base_iri=BASE_IRI, graph_prefix="g:", **options
        )

    with stop_before_commit():
        load()
    assert_same_rows(
        load().rows.select("graph_term", "obj"),
        [("<g:d>", "<x:o>"), ("<x:g>", "<x:o>")],
    )
    failed = SavedTables(spark, tmp_path).read(
        "failed_files", "file_path string, reason string"
    )
    assert_same_rows(
        failed,
        [("a.nq.gz", "undecodable"), ("b.nt", "bad line 2"), ("c.nt", "missing")],
    )
    assert load(fail_on_error=False).figures == {"loaded_files": 1, "failed_files": 2}
    saved_tables = SavedTables(spark, tmp_path)
    assert saved_tables.read("loaded", "obj string").count() == 3
    completed = (
        graph_loading.FILE_LOADS.read(saved_tables)
        .filter("status = 'completed'")
        .select("file_path", "records")
    )
    assert_same_rows(completed, [("a.nq", 2), ("b.nt", 1)])


def write_rdf_lines_table(directory, lines) -> str:
    return write_tables(
        directory,
        {
            "rdf_lines": [
                (1, line_no, "d", 1, line) for line_no, line in enumerate(lines, 1)
            ]
            * 2
        },
    )


def read_gzip_parts(directory) -> list[str]:
    return [
        gzip.decompress(path.read_bytes()).decode()
        for path in sorted(directory.glob("part-*.gz"))
    ]


def test_sparql_select_export_is_compressed_and_complete_in_every_format(
    spark, tmp_path, monkeypatch
):
    lines = [
        f"<x:{i}> {graph_queries.TYPE} {graph_queries.COMPOUND} ." for i in range(500)
    ]
    monkeypatch.setattr(
        graph_queries, "work_folder", lambda _, label: str(tmp_path / label)
    )
    assert (
        graph_queries.sparql_select_export(
            spark, write_rdf_lines_table(tmp_path, lines)
        ).count()
        == 500
    )
    parsers = {
        "json": lambda part: json.loads(part)["results"]["bindings"],
        "xml": lambda part: ElementTree.fromstring(part).findall(".//{*}result"),
        "csv": lambda part: part.splitlines()[1:],
        "tsv": lambda part: part.splitlines()[1:],
    }
    for format_name, parse_results in parsers.items():
        assert (
            sum(
                len(parse_results(part))
                for part in read_gzip_parts(tmp_path / "bindings" / format_name)
            )
            == 500
        )
    with pytest.raises(ValueError, match="compression"):
        rdf.run_query(spark, str(tmp_path), str(tmp_path), compression="xz")


def test_store_build_preserves_line_order_in_compressed_dump(
    spark, tmp_path, monkeypatch
):
    lines = [f"<x:{i // 2}> <x:p> <x:o> ." for i in range(400)] + ["", "bad\r"]
    monkeypatch.setattr(
        rdf_plans, "work_folder", lambda _, label: str(tmp_path / label)
    )
    assert (
        rdf_plans.triple_store_build(
            spark, write_rdf_lines_table(tmp_path, lines)
        ).count()
        == 200
    )
    assert read_gzip_parts(tmp_path / "dump-text") == ["\n".join([*lines, ""])]


def test_export_does_not_shuffle_fully_decoded_triples(
    spark, store_path, tmp_path, configure, monkeypatch, capsys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    write_lines = rdf.write_lines
    monkeypatch.setattr(
        rdf,
        "write_lines",
        lambda lines, *args: lines.explain() or write_lines(lines, *args),
    )
    exported = rdf.export_store(spark, store_path, str(tmp_path / "out")).rows
    assert_same_rows(
        exported, [(" ".join([*triple, "."]),) for triple in SAMPLE_TRIPLES]
    )
    last_shuffle = re.search(r"Exchange hashpartitioning.*", capsys.readouterr().out)[0]
    assert "pred" not in last_shuffle


def test_sort_derives_partition_count_from_uncompressed_size(
    spark, tmp_path, monkeypatch
):
    num_partitions = 3 * spark.sparkContext.defaultParallelism
    lines = [f"{i:0999d}" for i in range(20 * num_partitions)]
    (tmp_path / "text").mkdir()
    (tmp_path / "text/all.gz").write_bytes(
        gzip.compress("\n".join(reversed(lines)).encode())
    )
    monkeypatch.setattr(rdf, "_SORTED_PIECE_BYTES", 20_000)
    rdf.sort_text(spark, str(tmp_path / "text"))
    assert read_output_lines(tmp_path / "text") == lines
    assert len(pieces(tmp_path / "text")) == num_partitions
