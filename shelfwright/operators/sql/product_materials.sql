SELECT line_no, materials FROM mapped
