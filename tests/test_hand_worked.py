"""Job tests on small synthetic inputs, with results computed by hand from each job's spec."""

import pytest

from cartilha.domain import STATES
from cartilha.registry import discover_jobs
from cartilha.sources.schemas import INPUT_SCHEMAS
from tests.support import assert_same_rows, write_tables

A, B, C, D, E = (f"350000{number}" for number in range(1, 6))
PUBLIC_PRIMARY_INDEX_FIELDS = {
    "ensino": "fundamental",
    "anos_escolares": "iniciais (1-5)",
    "rede": "publica",
}


@pytest.fixture
def run(spark, tmp_path_factory):
    def run_job(job_name, **tables):
        source = write_tables(
            tmp_path_factory.mktemp("input"),
            {table_name: [] for table_name in INPUT_SCHEMAS} | tables,
        )
        return discover_jobs()[job_name](spark, source)

    return run_job


def at(municipality_id, year, **values):
    return {"id_municipio": municipality_id, "ano": year, **values}


def pupils(count, municipality_id=A, year=2024, **values):
    return [
        at(
            municipality_id,
            year,
            **{"presenca": "Presente", "alfabetizado": True, **values},
        )
    ] * count


def make_score_rows(count, municipality_id, probability, weight=1.0, literate=True):
    return [
        at(
            municipality_id,
            2024,
            prob_alfabetizado=probability,
            peso_aluno=weight,
            alfabetizado=literate,
        )
    ] * count


def school(municipality_id=A, year=2024, **values):
    active_defaults = {
        "tipo_situacao_funcionamento": "1",
        "etapa_ensino_fundamental_anos_iniciais": 1,
    }
    return at(municipality_id, year, **active_defaults | values)


def test_key_audit_counts_duplicates_and_rows_with_null_measures(run):
    audit_df = run(
        "context_key_audit",
        pupils=pupils(2)
        + pupils(1, B, 2023)
        + pupils(4, year=2022)
        + pupils(4, presenca="presente"),
        population=[at(A, 2024)] * 3 + [at(A, 2023), at(B, 2023)],
        gdp=[at(A, 2024), at(B, 2022), at(B, 2022)],
        development_atlas=[at(A, 2000)],
        education_index=[
            at(A, 2023, **PUBLIC_PRIMARY_INDEX_FIELDS),
            at(B, 2023, **PUBLIC_PRIMARY_INDEX_FIELDS),
            at(B, 2021, **PUBLIC_PRIMARY_INDEX_FIELDS | {"rede": "Publica"}),
        ],
    )
    assert_same_rows(
        audit_df,
        [
            ("population", 0, 1, 2, 4),
            ("prior_population", 1, 2, 0, 0),
            ("gdp", 2, 0, 1, 1),
            ("development_atlas", 3, 0, 0, 0),
            ("education_index", 1, 2, 0, 0),
        ],
    )


def test_join_coverage_counts_nulls_zero_denominators_and_nans_as_missing(run):
    coverage_df = run(
        "context_join_coverage",
        pupils=pupils(3) + pupils(1, B),
        school_census=[school(), school(B, tipo_situacao_funcionamento="2")],
        population=[at(A, 2024, populacao=5)] * 2
        + [
            at(B, 2024, populacao=0),
            at(A, 2023, populacao=0),
            at(B, 2023, populacao=2),
        ],
        gdp=[at(A, 2023, pib=10), at(B, 2023, pib=10)],
        development_atlas=[at(A, 2010)],
        education_index=[
            at(A, 2023, ideb=5.0, **PUBLIC_PRIMARY_INDEX_FIELDS),
            at(B, 2023, ideb=float("nan"), **PUBLIC_PRIMARY_INDEX_FIELDS),
        ],
    )
    assert_same_rows(
        coverage_df,
        [
            (2024, "school_census", 4, 1, 0.25, 1),
            (2024, "population", 4, 0, 0.0, 0),
            (2024, "gdp", 4, 3, 0.75, 1),
            (2024, "development_atlas", 4, 4, 1.0, 2),
            (2024, "education_index", 4, 1, 0.25, 1),
        ],
    )


def test_school_ids_match_as_exact_strings_within_year(run):
    audit_df = run(
        "school_id_match_audit",
        pupils=pupils(3, id_escola="7")
        + pupils(1, id_escola="07")
        + pupils(5)
        + pupils(1, year=2023, id_escola="7"),
        school_census=[at(B, 2024, id_escola="7")] * 2,
    )
    assert_same_rows(audit_df, [(2024, 2, 1, 0.5, 3), (2023, 1, 0, 0.0, 0)])


def test_census_shares_skip_nulls_except_for_library_or_reading_room(run):
    urban_school = school(
        tipo_localizacao="1",
        biblioteca=1,
        internet=1,
        quantidade_matricula_fundamental_anos_iniciais=10,
    )
    other_schools = [
        school(
            tipo_localizacao="1 ",
            sala_leitura=1,
            internet=0,
            quantidade_matricula_fundamental_anos_iniciais=40,
        ),
        school(),
        school(tipo_situacao_funcionamento="2", internet=0),
        school(etapa_ensino_fundamental_anos_iniciais=None, internet=0),
        school(year=2022),
    ]
    assert_same_rows(
        run(
            "census_infrastructure_shares",
            school_census=[urban_school, urban_school, *other_schools],
        ),
        [(2024, A, 4, 2 / 3, 3 / 4, 2 / 3, *[None] * 7, 20.0, None)],
    )


def test_state_coverage_ignores_unknown_codes_and_null_schools(run):
    valid_rows = pupils(2, codigo_uf="35", id_escola="s") + pupils(1, B, codigo_uf="12")
    invalid_rows = pupils(1, C, codigo_uf=" 33", id_escola="S") + pupils(
        1, D, codigo_uf="29", presenca=None
    )
    missing_states = ",".join(sorted(set(STATES.values()) - {"SP", "AC"}))
    assert_same_rows(
        run("state_coverage_by_year", pupils=valid_rows + invalid_rows),
        [(2024, 2, 3, 2, missing_states)],
    )


@pytest.mark.parametrize(
    ("training", "test", "expected"),
    [
        ((2, 2), (3, 1), [(False, 0.5, 4, 0.25, 0.75, 0.5)]),
        ((3, 1), (0, 9), [(True, 0.75, 9, 0.0, 1.0, None)]),
        ((1, 0), (0, 0), [(True, 1.0, 0, None, None, None)]),
        ((0, 0), (1, 1), []),
    ],
    ids=["tie", "one test class", "no test rows", "no training rows"],
)
def test_majority_baseline(run, training, test, expected):
    rows = [
        row
        for year, (positive_count, negative_count) in ((2023, training), (2024, test))
        for row in pupils(positive_count, year=year)
        + pupils(negative_count, year=year, alfabetizado=False)
    ]
    assert_same_rows(run("majority_baseline", pupils=rows), expected)


def test_leaderboard_breaks_ties_by_state_and_ranks_null_weight_states_last(run):
    def make_state_rows(state_code, positive_weight, negative_weight):
        return pupils(1, codigo_uf=state_code, peso_aluno=positive_weight) + pupils(
            1, codigo_uf=state_code, peso_aluno=negative_weight, alfabetizado=False
        )

    rows = (
        make_state_rows("35", 1.0, 3.0)
        + make_state_rows("12", 2.0, 6.0)
        + make_state_rows("29", 3.0, 1.0)
        + make_state_rows("53", None, None)
        + make_state_rows("00", 4.0, 0.0)
    )
    assert_same_rows(
        run("state_literacy_leaderboard", pupils=rows),
        [
            ("AC", 2, 0.25, -25.0, 1),
            ("SP", 2, 0.25, -25.0, 2),
            ("BA", 2, 0.75, 25.0, 3),
            ("DF", 2, None, None, 4),
        ],
    )


def test_top_risks_are_ranked_before_half_even_rounding(run):
    rows = (
        make_score_rows(100, A, 0.9375)
        + make_score_rows(100, B, 0.9375, literate=False)
        + make_score_rows(100, C, 0.9374)
    )
    rows += make_score_rows(99, D, 0.0) + make_score_rows(100, E, 0.0, weight=0.0)
    municipalities = [
        {"id_municipio": A, "nome": " Água", "sigla_uf": "sp"},
        {"id_municipio": B, "nome": "B"},
    ]
    assert_same_rows(
        run(
            "top_risk_municipalities", scored_pupils=rows, municipalities=municipalities
        ),
        [
            (1, C, None, 100, 0.063, 1.0),
            (2, A, " Água (sp)", 100, 0.062, 1.0),
            (3, B, None, 100, 0.062, 0.0),
            (4, E, None, 100, None, 1.0),
        ],
    )


def make_target_row(municipality_id, year=2024, **targets_by_year):
    return at(
        municipality_id,
        year,
        **{
            f"meta_alfabetizacao_{name[1:]}": value
            for name, value in targets_by_year.items()
        },
    )
