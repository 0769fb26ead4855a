SELECT line_no, attributes FROM mapped
