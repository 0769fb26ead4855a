SELECT line_no, images FROM mapped
