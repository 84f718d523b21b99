SELECT * FROM typed_extract
