"""DataFrame operators: preparation, the wide order table, customer features,
exact quintiles, segmentation, data-quality audits and table upserts."""
