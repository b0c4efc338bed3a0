"""Delivery CSV reader and optional side-table reader."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql.utils import AnalysisException
from starmart.sources.dictionary import BRAND_LIST, CANTON_LIST, CODE_LISTS, read_dictionary

# Declared headers (binding keys) of a made-up three-field delivery.
HEADERS = {"CODIGO": "codigo", "CANTON": "canton", "FECHA PROCESO": "fecha"}


def _write(folder: str, name: str, text: str) -> None:
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(text)


def test_dictionary_lists_read_back_from_one_file(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="dictionary-"), "lists.csv")
    # A made-up dictionary file: two lists side by side, the second one longer.
    records = ["CÓDIGO;DESCRIPCIÓN;PROVINCIA;TIPO;;Variable;Valor;Definición"]
    records += ['01450; Sígsig ;AZUAY;CANTON;;COLOR;AZU;"dark; ""navy"""', "NA;;;;;COLOR;NEG;", ";;;;;COLOR;ROJ;\"two\rlines\""]
    with open(path, "wb") as file:
        file.write("\r".join(records).encode("utf-8-sig"))
    cantons = read_dictionary(spark, path, CANTON_LIST).collect()
    assert [tuple(r) for r in cantons] == [("01450", " Sígsig ", "AZUAY", "CANTON")]
    codes = read_dictionary(spark, path, CODE_LISTS).collect()
    assert {tuple(r) for r in codes} == {("COLOR", "AZU", 'dark; "navy"'), ("COLOR", "NEG", None), ("COLOR", "ROJ", "two\rlines")}


def test_only_a_missing_optional_dictionary_is_empty(spark):
    folder = tempfile.mkdtemp(prefix="dictionary-")
    missing = read_dictionary(spark, f"{folder}/absent.csv", BRAND_LIST, optional=True)
    assert missing.columns == ["variable", "marca", "tipo", "categoria"] and missing.count() == 0
    with pytest.raises(AnalysisException):
        read_dictionary(spark, f"{folder}/absent.csv", BRAND_LIST).count()
    _write(folder, "other.csv", "Variable;Otra\rMarca;x\r")
    with pytest.raises(AnalysisException):
        read_dictionary(spark, f"{folder}/other.csv", BRAND_LIST, optional=True).count()
