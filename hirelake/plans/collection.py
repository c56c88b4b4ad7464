"""The derived tables of one collection, built lazily and at most once.

``Collection`` turns landed pages and documents into the five stored tables;
``Curation`` turns those into the three clean tables. A table is built when it
is first read, so a report pays only for what it uses. The dimensions' dense
ids are stored in the shared checkpoint folder when first used.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from hirelake.operators import curation as cur
from hirelake.operators import dimensions as dims
from hirelake.operators import listing, postings
from hirelake.session import stored_copy
from hirelake.sources.landed import LandedData, Lookups


class Tables(Mapping):
    """Tables by name, each built when it is first looked up."""

    def __init__(self, builders: dict[str, Callable[[], DataFrame]]):
        self._builders = builders

    def __getitem__(self, name: str) -> DataFrame:
        return self._builders[name]()

    def __iter__(self) -> Iterator[str]:
        return iter(self._builders)

    def __len__(self) -> int:
        return len(self._builders)


class Collection:
    """Stored tables derived from landed search pages and posting documents."""

    def __init__(
        self, docs: DataFrame, pages: DataFrame, materialize: bool = True, page_cap: int | None = None,
        columns: list[str] | None = None,
    ):
        """``page_cap`` limits the result pages read of each run, for a trial.
        ``columns`` names the staged columns that the job reads, if not all: others
        are neither parsed nor moved."""
        self.page_cap = page_cap
        self.columns = columns
        self.docs = docs
        self.pages = pages
        self.materialize = materialize

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, materialize: bool = True, columns: list[str] | None = None
    ) -> "Collection":
        landed = LandedData(spark, folder)
        return cls(landed.posting_docs, landed.search_pages, materialize=materialize, columns=columns)

    @property
    def spark(self) -> SparkSession:
        return self.docs.sparkSession

    @cached_property
    def listed(self) -> DataFrame:
        return listing.listed_ids(self.pages, self.page_cap)

    @cached_property
    def details(self) -> DataFrame:
        return listing.posting_details(self.docs, self.listed)

    @cached_property
    def quarantine(self) -> DataFrame:
        return listing.docs_quarantine(self.docs, self.listed)

    @cached_property
    def admitted(self) -> DataFrame:
        """(seq, id, run_id) of the landings their run listed."""
        return listing.admitted_keys(self.docs, self.listed)

    @cached_property
    def first(self) -> DataFrame:
        # Admission and the winning seq are settled on narrow columns; each
        # winning document is then read once.
        return postings.first_copies(self.docs, keys=self.admitted)

    @cached_property
    def staged(self) -> DataFrame:
        staged = postings.staged_postings(self.first)
        if self.columns:
            staged = staged.select(*self.columns)
        if self.materialize:
            # Every stored table and report reads this; storing it
            # computes listing, admission and deduplication once. None of them
            # needs the raw skill names.
            staged = stored_copy(staged.drop("key_skills"), "staged")
        return staged

    @cached_property
    def vacancies(self) -> DataFrame:
        return postings.vacancies(self.staged)

    @cached_property
    def companies(self) -> DataFrame:
        return dims.dim_companies(self.staged)

    @cached_property
    def locations(self) -> DataFrame:
        return dims.dim_locations(self.staged)

    @cached_property
    def skills(self) -> DataFrame:
        return dims.dim_skills(self.staged)

    @cached_property
    def links(self) -> DataFrame:
        links = dims.posting_skill_links(self.staged, self.skills)
        return stored_copy(links, "links") if self.materialize else links

    def stored_tables(self) -> Tables:
        return Tables({
            "vacancies": lambda: self.vacancies,
            "companies": lambda: self.companies,
            "locations": lambda: self.locations,
            "skills": lambda: self.skills,
            "vacancy_skill": lambda: self.links,
        })


class Curation:
    """Clean tables derived from the stored tables and the curation lookups."""

    def __init__(
        self, stored: Mapping[str, DataFrame], lookups: Lookups, collection: Collection | None = None,
        materialize: bool = True,
    ):
        """``stored`` holds the stored tables by name, built or saved. With
        ``materialize`` the clean postings are computed once for jobs that read
        them several times."""
        self.stored = stored
        self.lookups = lookups
        self.collection = collection
        self.materialize = materialize

    @classmethod
    def of(cls, collection: Collection, lookups: Lookups) -> "Curation":
        return cls(collection.stored_tables(), lookups, collection, collection.materialize)

    @property
    def stored_vacancies(self) -> DataFrame:
        return self.stored["vacancies"]

    @cached_property
    def prepared(self) -> DataFrame:
        """Enriched postings before the allowlist and the company lookup."""
        return cur.prepare_postings(self.stored_vacancies, self.lookups)

    @cached_property
    def relevant(self) -> DataFrame:
        """Prepared postings of allowlisted categories, company untranslated."""
        return cur.relevant_postings(self.prepared, self.lookups)

    @cached_property
    def vacancies(self) -> DataFrame:
        clean = cur.translate_companies(self.relevant, self.lookups)
        return stored_copy(clean, "clean") if self.materialize else clean

    @cached_property
    def skill_merge(self) -> DataFrame:
        return cur.merge_skill_synonyms(self.stored["skills"], self.lookups)

    @cached_property
    def links(self) -> DataFrame:
        links = cur.curate_links(self.stored["vacancy_skill"], self.skill_merge, self.vacancies)
        return stored_copy(links, "links")

    @cached_property
    def skills(self) -> DataFrame:
        return cur.curate_skills(self.links, self.skill_merge, self.lookups)

    @cached_property
    def companies(self) -> DataFrame:
        return cur.translated_company_dimension(self.stored["companies"], self.lookups)

    def clean_tables(self) -> Tables:
        return Tables({
            "clean_vacancies": lambda: self.vacancies,
            "clean_skills": lambda: self.skills,
            "clean_links": lambda: self.links,
        })
