"""Domain constants for the literacy test: years, codes, thresholds and feature columns."""

from cartilha.spec import FeatureSpec

YEAR = "ano"
MUNICIPALITY = "id_municipio"
SCHOOL = "id_escola"
STUDENT = "id_aluno"
WEIGHT = "peso_aluno"
LABEL = "alfabetizado"
SCORE = "prob_alfabetizado"
SCHOOL_SIZE = "alunos_avaliados_escola"

TRAIN_YEAR = 2023
TEST_YEAR = 2024
TARGET_YEARS = range(2024, 2031)
SEED = 42

# Minimum test score for a student to be classified as literate.
LITERACY_THRESHOLD = 743
# Municipalities with fewer scored students are too noisy to rank or to alert on.
MIN_STUDENTS = 100

# Official region codes: the first digit of a municipality code.
REGIONS = {
    "1": "Norte",
    "2": "Nordeste",
    "3": "Sudeste",
    "4": "Sul",
    "5": "Centro-Oeste",
}

# Official state codes and their abbreviations.
STATES = {
    "11": "RO",
    "12": "AC",
    "13": "AM",
    "14": "RR",
    "15": "PA",
    "16": "AP",
    "17": "TO",
    "21": "MA",
    "22": "PI",
    "23": "CE",
    "24": "RN",
    "25": "PB",
    "26": "PE",
    "27": "AL",
    "28": "SE",
    "29": "BA",
    "31": "MG",
    "32": "ES",
    "33": "RJ",
    "35": "SP",
    "41": "PR",
    "42": "SC",
    "43": "RS",
    "50": "MS",
    "51": "MT",
    "52": "GO",
    "53": "DF",
}

# Municipality-level feature columns, grouped by source, in feature table order.
CENSUS_FEATURES = (
    "n_escolas_anos_iniciais",
    "pct_escolas_urbanas",
    "pct_biblioteca_ou_sala_leitura",
    "pct_internet",
    "pct_internet_alunos",
    "pct_lab_informatica",
    "pct_agua_potavel",
    "pct_esgoto_rede_publica",
    "pct_energia_rede_publica",
    "pct_quadra_esportes",
    "pct_alimentacao",
    "media_matriculas_ai_por_escola",
    "pct_equipamento_computador",
)
ECONOMY_FEATURES = ("populacao", "pib_per_capita_ano_anterior")
ATLAS_FEATURES = (
    "idhm",
    "idhm_e",
    "idhm_l",
    "idhm_r",
    "indice_gini",
    "renda_pc",
    "prop_pobreza",
    "prop_pobreza_criancas",
    "taxa_analfabetismo_15_mais",
    "taxa_criancas_fora_escola_6_14",
    "expectativa_anos_estudo",
    "taxa_agua_encanada",
)
INDEX_FEATURES = (
    "ideb_ai_publica_anterior",
    "taxa_aprovacao_ai_anterior",
    "nota_saeb_lp_ai_anterior",
)
CONTEXT_FEATURES = CENSUS_FEATURES + ECONOMY_FEATURES + ATLAS_FEATURES + INDEX_FEATURES

LITERACY_SPEC = FeatureSpec(
    row_id=STUDENT,
    keys=(YEAR, MUNICIPALITY, SCHOOL),
    weight=WEIGHT,
    label=LABEL,
    categorical=("rede", "regiao", "sigla_uf"),
    numeric=(SCHOOL_SIZE, *CONTEXT_FEATURES),
    forbidden=("proficiencia",),
)

# Columns that identify a student record and are carried through feature building and scoring.
RECORD_COLUMNS = (STUDENT, YEAR, MUNICIPALITY, SCHOOL, WEIGHT, LABEL)
