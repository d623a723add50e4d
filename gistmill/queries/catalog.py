"""Registry of predefined queries by name, used by the CLI."""

from gistmill.queries import (
    dataset,
    extraction,
    reports,
    shards,
    text,
    updates,
    vocabulary,
)

QUERIES = {
    query.__name__: query
    for query in (
        extraction.with_file_name,
        extraction.extract_articles,
        extraction.select_article_id,
        extraction.explode_sections,
        extraction.keep_structured_abstracts,
        extraction.drop_short_sections,
        extraction.assemble_abstract,
        extraction.assemble_body,
        extraction.keep_complete_articles,
        extraction.explain_rejections,
        extraction.strip_citation_residue,
        extraction.render_sections,
        extraction.normalize_spacing,
        extraction.split_sentences,
        text.tokenize_words,
        text.restore_markers,
        text.process_articles,
        text.article_tokens,
        text.parse_marked_sections,
        text.learn_sentence_boundaries,
        text.tokenize_with_sentence_model,
        text.learn_abbreviations,
        text.tokenize_with_learned_abbreviations,
        dataset.split_dataset,
        dataset.assign_shards,
        dataset.write_listing,
        dataset.write_examples,
        vocabulary.term_counts,
        vocabulary.top_terms,
        vocabulary.build_vocabulary,
        vocabulary.write_vocabulary,
        vocabulary.corpus_top_terms,
        vocabulary.count_vectors,
        vocabulary.vocabulary_coverage,
        vocabulary.load_vocabulary,
        vocabulary.compare_vocabularies,
        vocabulary.unknown_terms_by_journal,
        shards.shuffle_epochs,
        shards.audit_shards,
        shards.reshard_examples,
        shards.scan_example_features,
        shards.vocabulary_from_shards,
        updates.upsert_articles,
        updates.refresh_vocabulary,
        reports.corpus_yield_by_journal,
        reports.dataset_statistics,
        reports.section_title_counts,
        reports.markup_text_loss,
        reports.section_threshold_sweep,
        reports.repeated_article_ids,
        reports.reconcile_manifest,
        reports.audit_id_lists,
        reports.link_article_versions,
        reports.approx_distinct_tokens,
        reports.approx_frequent_terms,
        reports.approx_length_quantiles,
    )
}
