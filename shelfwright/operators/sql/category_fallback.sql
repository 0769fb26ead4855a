SELECT line_no, CASE WHEN category = '' THEN categoryGallery ELSE category END AS code_list FROM feed
