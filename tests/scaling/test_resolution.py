from knotwork import Graph
from knotwork.learning import duplicates, resolution
from tests.support import EDGES_SCHEMA, NODES_SCHEMA, make_dataframe, rows


def test_placeholder_name_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    # All names are synthetic.
    names, labeled_pairs = ["Unnamed Holder"] * 600, []
    appointments = [(7, 9001), (500, 9001), *((n, 9002) for n in range(400))]
    for case in range(48):
        first_id, is_match = len(names), case % 2 == 0
        names += [f"Judged {case} {case} {case}"] * (2 + case // 2 % 2 * 5)
        appointments += [
            (first_id, 5000 + case),
            (first_id + 1, (5000 if is_match else 6000) + case),
        ]
        labeled_pairs.append((5 * case + 1, first_id, first_id + 1, is_match))
    nodes = [(n, name, "officer", "XVM", "a") for n, name in enumerate(names)]
    nodes += [
        (n, f"Firm {n}", "entity", "XVM", "a")
        for n in {entity for _, entity in appointments}
    ]
    graph = Graph(
        make_dataframe(
            spark, nodes, f"{NODES_SCHEMA}, country_codes string, dataset string"
        ),
        make_dataframe(
            spark,
            [
                (n, *appointment, "officer_of")
                for n, appointment in enumerate(appointments)
            ],
            EDGES_SCHEMA,
        ),
    )
    labels_df = make_dataframe(
        spark,
        labeled_pairs,
        "pair_id long, from_id long, to_id long, same_party boolean",
    )

    def spy_score_pairs(graph, pairs):
        assert pairs.count() < 1000
        return duplicates.score_pairs(graph, pairs)

    monkeypatch.setattr(resolution, "score_pairs", spy_score_pairs)
    merged_df = resolution.resolve_officers(graph, labels_df).filter(
        "id < 600 AND party_size > 1"
    )
    assert rows(merged_df) == [(7, 7, 2), (500, 7, 2)]
