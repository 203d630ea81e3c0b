"""Schemas for the input tables and the intermediate tables shared between jobs."""

from collections.abc import Iterable

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from cartilha.domain import ATLAS_FEATURES, CONTEXT_FEATURES, TARGET_YEARS

_LONG = LongType()
_DOUBLE = DoubleType()
_TEXT = StringType()
_BOOLEAN = BooleanType()
_INSTANT = TimestampType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _double_fields(names: Iterable[str]) -> dict[str, DataType]:
    return dict.fromkeys(names, _DOUBLE)


_YEARLY_TARGET_FIELDS = _double_fields(
    f"meta_alfabetizacao_{year}" for year in TARGET_YEARS
)

INPUT_SCHEMAS = {
    "pupils": _build_schema(
        id_aluno=_LONG,
        ano=_LONG,
        id_municipio=_TEXT,
        codigo_uf=_TEXT,
        id_escola=_TEXT,
        rede=_TEXT,
        presenca=_TEXT,
        peso_aluno=_DOUBLE,
        alfabetizado=_BOOLEAN,
        proficiencia=_DOUBLE,
        recebido_em=_INSTANT,
    ),
    "scored_pupils": _build_schema(
        id_escore=_LONG,
        ano=_LONG,
        id_municipio=_TEXT,
        id_escola=_TEXT,
        peso_aluno=_DOUBLE,
        alfabetizado=_BOOLEAN,
        prob_alfabetizado=_DOUBLE,
        recebido_em=_INSTANT,
    ),
    "school_census": _build_schema(
        id_escola=_TEXT,
        ano=_LONG,
        id_municipio=_TEXT,
        tipo_localizacao=_TEXT,
        tipo_situacao_funcionamento=_TEXT,
        etapa_ensino_fundamental_anos_iniciais=_LONG,
        quantidade_matricula_fundamental_anos_iniciais=_LONG,
        biblioteca=_LONG,
        sala_leitura=_LONG,
        internet=_LONG,
        internet_alunos=_LONG,
        laboratorio_informatica=_LONG,
        agua_potavel=_LONG,
        esgoto_rede_publica=_LONG,
        energia_rede_publica=_LONG,
        quadra_esportes=_LONG,
        alimentacao=_LONG,
        equipamento_computador=_LONG,
    ),
    "population": _build_schema(id_municipio=_TEXT, ano=_LONG, populacao=_LONG),
    "gdp": _build_schema(id_municipio=_TEXT, ano=_LONG, pib=_LONG),
    "development_atlas": _build_schema(
        id_municipio=_TEXT, ano=_LONG, **_double_fields(ATLAS_FEATURES)
    ),
    "education_index": _build_schema(
        id_municipio=_TEXT,
        ano=_LONG,
        ensino=_TEXT,
        anos_escolares=_TEXT,
        rede=_TEXT,
        ideb=_DOUBLE,
        taxa_aprovacao=_DOUBLE,
        nota_saeb_lingua_portuguesa=_DOUBLE,
    ),
    "municipalities": _build_schema(id_municipio=_TEXT, nome=_TEXT, sigla_uf=_TEXT),
    "literacy_targets": _build_schema(
        id_municipio=_TEXT,
        ano=_LONG,
        rede=_TEXT,
        taxa_alfabetizacao=_DOUBLE,
        **_YEARLY_TARGET_FIELDS,
    ),
    "indicator_history": _build_schema(
        id_municipio=_TEXT,
        ano=_LONG,
        rede=_TEXT,
        taxa_alfabetizacao=_DOUBLE,
        media_portugues=_DOUBLE,
    ),
    "target_results": _build_schema(
        id_localidade=_TEXT, nivel=_TEXT, ano=_LONG, gap_para_meta_2030=_DOUBLE
    ),
    "boundaries": _build_schema(code_muni=_DOUBLE, geometry=BinaryType()),
}

_PUPIL_FIELDS = {
    "id_aluno": _LONG,
    "ano": _LONG,
    "id_municipio": _TEXT,
    "id_escola": _TEXT,
    "peso_aluno": _DOUBLE,
    "alfabetizado": _BOOLEAN,
}
_CONTEXT_FIELDS = _double_fields(CONTEXT_FEATURES) | {
    "n_escolas_anos_iniciais": _LONG,
    "populacao": _LONG,
}

FEATURE_TABLE = _build_schema(
    **_PUPIL_FIELDS,
    rede=_TEXT,
    alunos_avaliados_escola=_LONG,
    regiao=_TEXT,
    sigla_uf=_TEXT,
    **_CONTEXT_FIELDS,
)
LATEST_TARGETS = _build_schema(
    id_municipio=_TEXT, rede=_TEXT, taxa_base=_DOUBLE, **_YEARLY_TARGET_FIELDS
)
PREDICTIONS = _build_schema(**_PUPIL_FIELDS, prob_alfabetizado=_DOUBLE)
MAP_LAYER = _build_schema(
    id_municipio=_TEXT, geometry=BinaryType(), risco=_DOUBLE, has_data=_BOOLEAN
)
ENRICHED_PUPILS = _build_schema(
    **_PUPIL_FIELDS,
    rede=_TEXT,
    regiao=_TEXT,
    sigla_uf=_TEXT,
    **_CONTEXT_FIELDS,
    recebido_em=_INSTANT,
)
PUPIL_RISKS = _build_schema(
    id_aluno=_LONG,
    id_municipio=_TEXT,
    id_escola=_TEXT,
    recebido_em=_INSTANT,
    prob_alfabetizado=_DOUBLE,
    risco=_DOUBLE,
)
