"""Small input tables covering the edge cases that the schemas allow.

All pupils, municipalities, names and values are synthetic, and the unusual spellings are
deliberate.
"""

import random
from datetime import UTC, datetime, timedelta
from itertools import cycle, product

from cartilha.domain import ATLAS_FEATURES, TARGET_YEARS
from cartilha.sources.schemas import INPUT_SCHEMAS

MUNICIPALITY_IDS = [
    f"{state}{number:05d}"
    for state in (12, 23, 29, 35, 43, 52)
    for number in range(1, 5)
]
SKEWED_MUNICIPALITY = "3500001"
UNKNOWN = "9900001"
NULL_WEIGHT_MUNICIPALITY = "2300001"

NETWORKS = (
    ["Municipal"] * 12 + ["Estadual"] * 4 + ["Estadual ", "", None, "d'Água", "ｚ", "𝐀"]
)
EDGE_CASE_NAMES = [
    ' Água, "Boa" ',
    "Água",
    "Line\nbreak",
    "Back\\slash",
    "x" * 500,
    None,
    "Twin",
    "Twin",
]


def generate_edge_case_tables(seed=7):
    """Generate all input tables as lists of rows, keyed by table name."""
    rng = random.Random(seed)
    literacy_rates = {
        municipality_id: rng.uniform(0.2, 0.85)
        for municipality_id in [*MUNICIPALITY_IDS, UNKNOWN]
    }
    tables_to_duplicate = {
        "pupils": _pupils(rng, literacy_rates),
        "scored_pupils": _generate_scores(rng, literacy_rates),
        "school_census": _generate_census(rng),
        "population": _generate_yearly_rows(
            rng,
            range(2020, 2027),
            lambda _: {"populacao": rng.choice([0, 900, 2**53, 2**53 + 1])},
        ),
        "gdp": _generate_yearly_rows(
            rng, range(2020, 2026), lambda _: {"pib": rng.randrange(10**11)}
        ),
        "development_atlas": _generate_yearly_rows(
            rng, (2000, 2010), lambda _: _generate_atlas_features(rng)
        ),
        "education_index": _index(rng, literacy_rates),
        "literacy_targets": _generate_targets(rng),
        "indicator_history": _generate_history(rng, literacy_rates),
        "target_results": _generate_results(rng),
    }
    tables = {
        name: rows + rng.sample(rows, len(rows) // 10)
        for name, rows in tables_to_duplicate.items()
    }
    tables["municipalities"] = [
        {"id_municipio": municipality_id, "nome": name, "sigla_uf": state}
        for municipality_id, name, state in zip(
            MUNICIPALITY_IDS[2:],
            cycle(EDGE_CASE_NAMES),
            cycle(["SP", "sp", None, "all"]),
        )
    ]
    tables["boundaries"] = [
        {
            "code_muni": float(municipality_id),
            "geometry": _maybe_null(rng, rng.randbytes(40)),
        }
        for municipality_id in [*MUNICIPALITY_IDS[1:], "4300099"]
    ]
    return tables


def _maybe_null(rng, value, null_rate=0.1):
    return None if rng.random() < null_rate else value


def _generate_weight(rng, municipality_id):
    if municipality_id == NULL_WEIGHT_MUNICIPALITY:
        return None
    return _maybe_null(
        rng, rng.choice([0.0, 1.0, round(rng.uniform(0.8, 2), 3), rng.uniform(0.8, 2)])
    )


def _pupils(rng, literacy_rates):
    rows = []
    for municipality_id, year in product(literacy_rates, range(2021, 2026)):
        pupil_count = rng.randrange(1, 140) if year in (2023, 2024) else 2
        for _ in range(
            pupil_count
            + 500 * (municipality_id == SKEWED_MUNICIPALITY and year in (2023, 2024))
        ):
            attendance = rng.choice(
                ["Presente"] * 20 + ["Ausente", "presente", "Presente ", None]
            )
            rows.append(
                {
                    "id_aluno": len(rows),
                    "ano": year,
                    "id_municipio": municipality_id,
                    "codigo_uf": rng.choice(
                        [municipality_id[:2]] * 30 + ["35", " 35", "00", None]
                    ),
                    "id_escola": rng.choice(
                        [f"{municipality_id}-{n % 3}" for n in range(9)] + ["one", None]
                    ),
                    "rede": rng.choice(NETWORKS + ["Privada"] * (year == 2024)),
                    "presenca": attendance,
                    "peso_aluno": _generate_weight(rng, municipality_id),
                    "alfabetizado": rng.random() < literacy_rates[municipality_id],
                    "proficiencia": rng.choice([None, 700.0, 743.0, 790.0]),
                    "recebido_em": datetime(2024, 12, 1, tzinfo=UTC)
                    + timedelta(
                        days=rng.choice([-300, 0, 0, 90, 200]),
                        seconds=-rng.randrange(2),
                    ),
                }
            )
    duplicate_row = next(
        row for row in rows if row["ano"] == 2024 and row["presenca"] == "Presente"
    )
    return rows + [duplicate_row] * 300


def _generate_scores(rng, literacy_rates):
    rows = []
    for municipality_id in literacy_rates:
        for _ in range(
            900
            if municipality_id == SKEWED_MUNICIPALITY
            else rng.choice([1, 40, 110, 130, 150])
        ):
            noisy_rate = min(
                1.0, max(0.0, rng.gauss(literacy_rates[municipality_id], 0.1))
            )
            score = rng.choice(
                [
                    noisy_rate,
                    noisy_rate,
                    round(noisy_rate, 1),
                    0.5,
                    rng.choice([0.0, 1.0, noisy_rate]),
                ]
            )
            rows.append(
                {
                    "id_escore": -len(rows),
                    "ano": 2024,
                    "id_municipio": municipality_id,
                    "id_escola": _maybe_null(rng, "s"),
                    "peso_aluno": _generate_weight(rng, municipality_id),
                    "alfabetizado": rng.random() < score,
                    "prob_alfabetizado": score,
                    "recebido_em": datetime(2025, 3, 2, tzinfo=UTC)
                    + timedelta(
                        days=rng.randrange(5), microseconds=rng.choice([-1, 0, 10**9])
                    ),
                }
            )
    return rows + [rows[0]] * 400


def _generate_census(rng):
    flags = INPUT_SCHEMAS["school_census"].names[7:]
    return [
        {
            "id_escola": (
                f"{municipality_id}-{number}"
                if number == 0
                else f"census-{municipality_id}-{number}"
            ),
            "ano": year,
            "id_municipio": municipality_id,
            "tipo_localizacao": rng.choice(["1", "2", "1 ", None]),
            "tipo_situacao_funcionamento": rng.choice(["1", "1", "1", "1", "2", None]),
            "etapa_ensino_fundamental_anos_iniciais": rng.choice([1, 1, 1, 1, 0, None]),
            "quantidade_matricula_fundamental_anos_iniciais": _maybe_null(
                rng, rng.randrange(500)
            ),
            **{flag: rng.choice([0, 1, None]) for flag in flags},
            # One feature is entirely null in the training year, and one is constant.
            "internet_alunos": 1 if year == 2024 else None,
            "alimentacao": 1,
        }
        for municipality_id, year, number in product(
            MUNICIPALITY_IDS[1:], range(2022, 2026), range(6)
        )
    ]


def _generate_yearly_rows(rng, years, generate_measures):
    return [
        {"id_municipio": municipality_id, "ano": year}
        | {
            name: _maybe_null(rng, value)
            for name, value in generate_measures(municipality_id).items()
        }
        for municipality_id, year in product(MUNICIPALITY_IDS, years)
        if rng.random() > 0.1
    ]


def _generate_atlas_features(rng):
    return {name: round(rng.random(), 1) for name in ATLAS_FEATURES} | {
        "indice_gini": 0.1
    }


def _index(rng, literacy_rates):
    def generate_measures(municipality_id):
        return {
            "ideb": rng.choice(
                [10 * literacy_rates[municipality_id]] * 5 + [float("nan")]
            ),
            "taxa_aprovacao": rng.choice([90.0, 95.5, float("nan")]),
            "nota_saeb_lingua_portuguesa": 150 + 100 * literacy_rates[municipality_id],
        }

    categories = product(
        ("fundamental", "medio"), ("iniciais (1-5)", "finais"), ("publica", "Publica")
    )
    return [
        row | {"ensino": level, "anos_escolares": stage, "rede": network}
        for level, stage, network in categories
        for row in _generate_yearly_rows(
            rng, (2019, 2021, 2023, 2024), generate_measures
        )
    ]


def _generate_targets(rng):
    return [
        {
            "id_municipio": municipality_id,
            "ano": year,
            "rede": network,
            "taxa_alfabetizacao": 50.0,
        }
        | {
            f"meta_alfabetizacao_{y}": _maybe_null(rng, rng.uniform(30, 80), 0.4)
            for y in TARGET_YEARS
        }
        for municipality_id, year in product([*MUNICIPALITY_IDS, None], (2023, 2024))
        for network in ("Municipal", None, None)
        if (municipality_id, year) != (MUNICIPALITY_IDS[6], 2024)
    ]


def _generate_history(rng, literacy_rates):
    networks = [
        "Publica (Estadual e Municipal)",
        "Pública (Estadual e Municipal)",
        "Municipal",
    ]
    return [
        {
            "id_municipio": municipality_id,
            "ano": year,
            "rede": network,
            "taxa_alfabetizacao": (
                None
                if municipality_id == MUNICIPALITY_IDS[3]
                else rng.gauss(literacy_rates[municipality_id], 0.01)
            ),
            "media_portugues": _maybe_null(rng, rng.uniform(700, 800)),
        }
        for municipality_id, year in product(literacy_rates, (2023, 2024))
        for network in [*rng.sample(networks, rng.randrange(4)), "Estadual"]
    ]


def _generate_results(rng):
    return [
        {
            "id_localidade": _maybe_null(rng, municipality_id),
            "nivel": level,
            "ano": year,
            "gap_para_meta_2030": _maybe_null(rng, float(rng.randrange(-10, 51, 5))),
        }
        for municipality_id, level, year in product(
            MUNICIPALITY_IDS, ("municipio", "uf", "Municipio"), (2023, 2024)
        )
    ]
