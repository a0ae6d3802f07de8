from transitloom.cli import main

main()
