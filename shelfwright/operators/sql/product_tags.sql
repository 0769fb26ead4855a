SELECT line_no, tags FROM mapped
