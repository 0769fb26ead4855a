SELECT line_no, id, type, primaryProductId FROM mapped
