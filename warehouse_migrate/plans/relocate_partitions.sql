-- Storage locations with the old cluster URI replaced literally.
SELECT sd_id, replace(location, 'hdfs://nn1.corp.invalid:8020/', 'hdfs://nn9.corp.invalid:9000/') AS location
FROM ms_sds
