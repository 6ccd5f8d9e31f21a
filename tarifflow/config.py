"""Defaults of the tariff pipeline: countries, column names and dictionaries.

Everything here is a parameter default. Jobs accept replacements, so a new
country, a renamed column or a grown dictionary needs no code change.
"""

from __future__ import annotations

import datetime as _dt

# Countries whose newest CSV delivery is loaded into the tables.
LOAD_COUNTRIES: tuple[str, ...] = ("bo", "hn", "gt", "sv")

# Countries whose newest workbook is converted to CSV before loading.
CONVERT_COUNTRIES: tuple[str, ...] = ("bo", "hn", "gt")

# Header names a delivery is expected to carry, in their expected order.
EXPECTED_HEADER: tuple[str, ...] = (
    "fecha_de_reporte",
    "pais",
    "proveedor",
    "categoria",
    "tipo_de_cargo",
    "consumo",
    "precio_kwh",
    "precio_potencia",
    "tarifa_cargo",
    "inicio_tarifa",
    "fin_tarifa",
)

# Source header name -> standardized column name, in standardized order.
RENAMES: dict[str, str] = {
    "fecha_de_reporte": "RPRT_DT",
    "pais": "CTRY_CD",
    "proveedor": "SPLY_NM_FULL",
    "categoria": "RT",
    "tipo_de_cargo": "TP_CHRG",
    "consumo": "CNSMPT",
    "precio_kwh": "PRC_PER_KWH_WH_IVA_PBL_RT",
    "precio_potencia": "PRC_PER_KW_WH_IVA_POT",
    "tarifa_cargo": "PRC_PER_TRF_CHRG",
    "inicio_tarifa": "INV_PBL_RT_START",
    "fin_tarifa": "INV_PBL_RT_END",
}

# Standardized columns that hold dates parsed from month/day/year text.
DATE_COLUMNS: tuple[str, ...] = ("RPRT_DT", "INV_PBL_RT_START", "INV_PBL_RT_END")

# Source header names of those date columns.
SOURCE_DATE_COLUMNS: tuple[str, ...] = ("fecha_de_reporte", "inicio_tarifa", "fin_tarifa")

# Supplier code column appended after the renamed columns.
SUPPLIER_CODE = "SPLY_NM"
UNKNOWN_SUPPLIER = "Unknown"

# The standardized columns in table order.
STANDARD_COLUMNS: tuple[str, ...] = tuple(RENAMES.values()) + (SUPPLIER_CODE,)

# Country names as delivered -> two-letter code; matching is exact.
COUNTRY_CODES: dict[str, str] = {
    "Bolivia": "BO",
    "Guatemala": "GT",
    "Honduras": "HN",
    "Colombia": "CO",
    "El Salvador": "SV",
    "Salvador": "SV",
}

# Built-in supplier dictionary: (country, full name as delivered, code).
# Used when no supplier directory table is supplied; matching is exact.
DEFAULT_SUPPLIERS: tuple[tuple[str, str, str], ...] = (
    ("GT", "DISTRIBUIDORA DE ELECTRICIDAD DE ORIENTE SA", "DEORSA"),
    ("GT", "EMPRESA ELECTRICA DE GUATEMALA S A", "EEGSA"),
    ("GT", "DISTRIBUIDORA DE ELECTRICIDAD DE OCCIDENTE SA", "DEOCSA"),
    ("GT", "EMPRESA ELECTRICA DE GUATEMALA SA", "EEGSA"),
    ("HN", "ENEE", "ENEE"),
    ("BO", "EMPRESA DE LUZ Y FUERZA ELECTRICA COCHABAMBA S A", "ELFEC"),
    ("BO", "COMPAÑIA ELECTRICA SUCRE S A", "CESSA"),
    ("BO", "SERVICIOS ELECTRICOS POTOSI SA", "SEPSA"),
    ("BO", "COOPERATIVA RURAL DE ELECTRIFICACION L T D A", "CRE"),
    ("BO", "ELECTRICIDAD DE LA PAZ S A", "DELAPAZ"),
    ("SV", "EMPRESA ELECTRICA DE ORIENTE S A DE C V", "EEO"),
    ("SV", "DISTRIBUIDORA ELECTRICA DE USULUTAN S A DE C V", "DEUSEM"),
    ("SV", "DISTRIBUIDORA DE ELECTRICIDAD DEL SUR S A DE C V", "DELSUR"),
    ("SV", "CAESS S A DE C V", "CAESS"),
    ("SV", "AES CLESA Y COMPANIA S EN C DE C V", "AES"),
    ("CO", "ESSA ELEC.SANTANDER", "ESSA"),
    ("CO", "EMPRESAS PÚBLICAS DE MEDELLIN E.S.P.", "EPM"),
    ("CO", "CENTRAL HIDROELÉCTRICA DE CALDAS S.A E.S.P", "CHEC"),
    ("CO", "CARIBEMAR", "CARIBEMAR"),
    ("CO", "ENERTOTAL", "ENERTOTAL"),
    ("CO", "ENERGIA DE PEREIRA S.A E.S.P", "EEP"),
    ("CO", "EMCALI E.I.C.E. ESP", "EMCALI"),
    ("CO", "CODENSA S.A", "ESP"),
    ("CO", "ENEL COLOMBIA S.A. E.S.P", "ENEL"),
    ("CO", "CENTRALES ELECTRICAS DEL NORTE DE SANTANDER SA ESP CENS", "CENS"),
    ("CO", "FIDUCIARIA BOGOTA S.A.", "FIDUBOGOTA"),
    ("CO", "CELSIA TOLIMA", "CELSIA"),
    ("CO", "CARIBESOL", "CARIBESOL"),
    ("CO", "FIDEICOMISOS SOCIEDAD FIDUCIARIA DE OCCIDENTE SA", "FIDUOCCIDENTE"),
)

# Label used in verdict messages.
DEFAULT_LABEL = "PUBLIC_RATES"

# Name under which the standardized table is registered.
DEFAULT_TABLE_NAME = "public_rates_std"

# Largest number of expired rows embedded in an alert.
ALERT_SAMPLE_LIMIT = 999

# Calendar used by the day-by-day reports.
CALENDAR_FIRST = _dt.date(2023, 1, 1)
CALENDAR_LAST = _dt.date(2024, 12, 31)

# Tariff key and value used by the history reports.
TARIFF_KEY: tuple[str, ...] = ("feed_country", "SPLY_NM_FULL", "RT", "TP_CHRG", "CNSMPT")
TARIFF_VALUE: tuple[str, ...] = (
    "PRC_PER_KWH_WH_IVA_PBL_RT",
    "PRC_PER_KW_WH_IVA_POT",
    "PRC_PER_TRF_CHRG",
    "INV_PBL_RT_START",
    "INV_PBL_RT_END",
)
