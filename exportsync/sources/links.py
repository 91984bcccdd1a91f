"""Export links found in admin pages."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exportsync.functions.urls import resolve

MODULES = ("appointments", "customers", "payments")
AJAX = "admin-ajax.php"


def _says(text: Column, *words: str) -> Column:
    """Whether the words occur in ``text`` in this order, in any case."""
    return F.lower(text).rlike("(?s)" + ".*".join(re.escape(w.lower()) for w in words))


def export_links(pages: DataFrame, modules: Sequence[str] = MODULES,
                 page: str = "agenda") -> DataFrame:
    """One row per (page, module): the module's export URL and the rule that
    found it.

    1. the first link that names the module and then an export, resolved
       against the page's base URL; entities are not decoded;
    2. else the first quoted call of ``admin-ajax.php`` with an export
       action, placed under ``/wp-admin/``, whatever its module;
    3. else the conventional admin URL for the module and ``page``.

    The page is cut at its quotes once, and the modules search the pieces:
    a link is a piece after one that ends in ``href=``.
    """
    pieces, base = F.col("pieces"), F.col("base_url")
    cut = pages.select("page_id", "base_url", F.split("html", "[\"']").alias("pieces"))
    before = F.concat(F.array(F.lit("")), pieces)
    linked = F.zip_with(pieces, F.slice(before, F.lit(1), F.size(pieces)),
                        lambda piece, last: F.when(_says(last, "href=") & F.lower(last).endswith("href="), piece))
    calls = F.filter(pieces, lambda piece: _says(piece, AJAX, "action", "export"))
    found = cut.select("page_id", "base_url", linked.alias("links"), F.get(calls, F.lit(0)).alias("call"))

    def choice(module: str) -> Column:
        link = F.get(F.filter("links", lambda x: _says(x, f"module={module}", "export")), F.lit(0))
        call = F.substr("call", F.locate(AJAX, F.lower("call")))
        usual = F.concat(F.regexp_replace(base, "/+$", ""),
                         F.lit(f"/wp-admin/admin.php?page={page}&module={module}&action=export"))
        return F.struct(
            F.lit(module).alias("module"),
            F.when(link.startswith("http"), link).when(link.isNotNull(), resolve(base, link))
            .when(F.col("call").isNotNull(), resolve(base, F.concat(F.lit("/wp-admin/"), call)))
            .otherwise(usual).alias("export_url"),
            F.when(link.isNotNull(), 1).when(F.col("call").isNotNull(), 2).otherwise(3).alias("rule"))

    return found.select("page_id", F.inline(F.array(*map(choice, modules))))
