"""Jobs that clean, label, deduplicate, tokenise and pack text for model training."""
